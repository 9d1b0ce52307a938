"""The standard model and colour lookups, for publishing a fresh deployment's
dimensions when no curated tables exist yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearwatch.schemas import CAR_COLORS_SCHEMA, CAR_MODELS_SCHEMA

# Standard car models: (model_id, car_brand, car_model), seven models of four brands.
STANDARD_CAR_MODELS = (
    (1, "Mazda", "3"),
    (2, "Mazda", "6"),
    (3, "Toyota", "Corolla"),
    (4, "Hyundai", "i20"),
    (5, "Kia", "Sportage"),
    (6, "Kia", "Rio"),
    (7, "Kia", "Picanto"),
)

# Standard car colours: (color_id, color_name). There is no Silver among them.
STANDARD_CAR_COLORS = (
    (1, "Black"),
    (2, "Red"),
    (3, "Gray"),
    (4, "White"),
    (5, "Green"),
    (6, "Blue"),
    (7, "Pink"),
)


def standard_car_models(spark: SparkSession) -> DataFrame:
    """The standard model lookup as a typed frame."""
    return spark.createDataFrame(list(STANDARD_CAR_MODELS), CAR_MODELS_SCHEMA)


def standard_car_colors(spark: SparkSession) -> DataFrame:
    """The standard colour lookup as a typed frame."""
    return spark.createDataFrame(list(STANDARD_CAR_COLORS), CAR_COLORS_SCHEMA)

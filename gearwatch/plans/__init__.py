"""Named end-to-end jobs. Each takes a session and the folder that holds the
tables (``car_models``, ``car_colors``, ``cars``, ``sensor_messages``) and
returns a DataFrame; nothing is collected to the driver."""

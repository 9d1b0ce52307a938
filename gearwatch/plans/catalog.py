"""The batch jobs by name, for the command line."""

from __future__ import annotations

from gearwatch.plans import core, drives, fleet, quality, synthetic

BATCH_JOBS = {
    name: getattr(module, name)
    for module in (core, quality, fleet, drives, synthetic)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and name not in ("alert_summary",)
}

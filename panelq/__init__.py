"""panelq: data-quality jobs for time-series panels on Apache Spark.

A panel is a table with one row per entity and time bucket (here: taxi trip
counts per pickup zone and 15-minute bucket).  The package profiles history
against new data, runs the five panel checks, plants reproducible faults to
exercise monitoring, verifies them, and keeps stream versions of the checks.
Everything is expressed with DataFrame operations so Catalyst plans it.
"""

from panelq.spec import PanelSpec, Thresholds, DEFAULT_SPEC, DEFAULT_THRESHOLDS

__all__ = ["PanelSpec", "Thresholds", "DEFAULT_SPEC", "DEFAULT_THRESHOLDS"]

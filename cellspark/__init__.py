"""Battery-fleet health analytics on Spark.

Raw charge/discharge telemetry becomes per-cycle features and degradation
series; those tables are profiled, cleaned, engineered, used to train and
evaluate state-of-health (SOH) and capacity regressors and an anomaly
ensemble, and live readings are scored in batch or as a stream.

Every operator is a ``DataFrame -> DataFrame`` function keyed by
``battery_id``; jobs that read whole tables from a folder live in
:mod:`cellspark.plans`.
"""

__version__ = "0.1.0"

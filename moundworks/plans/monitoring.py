"""Monitor the predictions table and backfill its monitoring history from a prediction log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, trunc, unix_micros

from moundworks.functions.values import utc_day
from moundworks.operators.profiles import MonitorSpec
from moundworks.schema import PREDICTIONS_TABLE
from moundworks.sources.namespace import Namespace
from moundworks.streaming.monitor import LOOKBACK_DAYS, Monitor

log = logging.getLogger(__name__)


def monitor_predictions(
    namespace: Namespace,
    table: str = PREDICTIONS_TABLE,
    lookback_days: int | None = LOOKBACK_DAYS,
    arrivals: DataFrame | None = None,
    stored: DataFrame | None = None,
) -> Monitor:
    """Create or reuse the monitor for `table`, refresh it, and return it so its metrics can be read.

    For predictions outside the namespace, pass both a streaming (`arrivals`) and a batch (`stored`) DataFrame.
    """
    columns = (namespace.read(table) if arrivals is None else arrivals).columns
    monitor = Monitor(
        namespace, table, MonitorSpec().limited_to(columns), lookback_days
    )
    monitor.refresh(arrivals, stored)
    log.info(
        "%s monitor; profile in %s",
        "New" if monitor.is_new else "Reused",
        monitor.profile_table,
    )
    if monitor.drift_report() is None:
        log.info("No drift so far: it takes predictions of a second day.")
    else:
        log.info("Drift in %s", monitor.drift_table)
    return monitor


def backfill_monitor(
    namespace: Namespace, prediction_log: DataFrame, spec: MonitorSpec = MonitorSpec()
) -> Monitor:
    """Replay `prediction_log` month by month: overwrite the predictions table, then refresh its monitor.

    Afterwards, the predictions table holds only the last month and the monitor's tables cover all months.
    """
    monitor = Monitor(namespace, PREDICTIONS_TABLE, spec, lookback_days=None)
    micros = unix_micros(spec.timestamp)
    month_bounds = prediction_log.groupBy(trunc(utc_day(spec.timestamp), "month")).agg(
        F.min(micros), F.max(micros)
    )
    for _, *bounds in sorted(month_bounds.collect()):
        in_month = col(spec.timestamp).between(
            *(timestamp_micros(lit(bound)) for bound in bounds)
        )
        namespace.write(
            prediction_log.filter(in_month), PREDICTIONS_TABLE, overwrite=True
        )
        monitor.refresh()
    return monitor

"""Connect the live tables to a folder of source tables."""

from __future__ import annotations

from functools import partial

from outlay.plans.warehouse import Workspace
from outlay.sources.parquet import DEFAULT_FILES_PER_BATCH, stream_source
from outlay.sources.schemas import SCHEMAS
from outlay.streaming import live
from outlay.streaming.runner import LiveTable

# Each live table's start function and its input besides the feed: a static table or second stream.
LIVE_TABLES = {
    "current_invoices": (live.current_invoices, "stage_suppliers"),
    "split_alerts": (live.split_alerts, "dim_suppliers"),
    "monthly_spend": (live.monthly_spend, "dim_time"),
    "quality_monitor": (live.quality_monitor, "stage_suppliers"),
    "preauthorization": (live.preauthorization, "autorizaciones"),
}


def start_live_table(
    workspace: Workspace,
    name: str,
    every: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> LiveTable:
    """Start or resume one of the `LIVE_TABLES` in `<root>/live/<name>`.

    A static input table is materialized once, when the stream starts.
    """
    start_fn, input_name = LIVE_TABLES[name]
    read_stream = partial(
        stream_source,
        workspace.spark,
        workspace.data_dir,
        files_per_batch=files_per_batch,
    )
    if input_name in SCHEMAS:
        input_df = read_stream(input_name)
    else:
        workspace.keep(input_name)
        input_df = workspace[input_name]
    return start_fn(
        read_stream("facturas_erp"), input_df, f"{workspace.root}/live/{name}", every
    )

"""Every job by name, for the command line.

A job is a public function of (session, folder) defined in one of the job
modules below; the load, ingest and dashboard refresh jobs live in their own
modules and are added by name.
"""

from __future__ import annotations

from larder.plans import audits, insights, lake_load, reports, snapshot, streams
from larder.plans.dashboard_refresh import dashboard_refresh


def _defined_in(module) -> dict:
    return {
        name: obj
        for name, obj in vars(module).items()
        if not name.startswith("_") and callable(obj) and getattr(obj, "__module__", "") == module.__name__
    }


def jobs() -> dict:
    """Job name -> function of (spark, folder)."""
    found = {}
    for module in (reports, audits, insights, streams):
        found.update(_defined_in(module))
    found["load_order_snapshot"] = snapshot.load_order_snapshot
    found["ingest_order_payloads"] = snapshot.ingest_order_payloads
    found["merge_order_history"] = snapshot.merge_order_history
    found["publish_warehouse_versions"] = snapshot.publish_warehouse_versions
    found["ingest_and_load_orders"] = lake_load.ingest_and_load_orders
    found["dashboard_refresh"] = dashboard_refresh
    return dict(sorted(found.items()))

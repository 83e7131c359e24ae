"""Job registries, keyed by name. Each job takes a session, a source and an output directory."""

from tallyard.jobs import (
    briefing,
    dashboard,
    exports,
    ingest,
    landing,
    requests,
    revisions,
    star,
    warehouse,
)
from tallyard.plans.catalogue import index_by_name

# Jobs that require the raw published tables.
FOLDER_JOBS = index_by_name(
    landing.land_raw_files,
    landing.source_catalogue,
    ingest.store_rebuild,
    ingest.national_refresh,
    ingest.ingest_offence_detail,
    ingest.ingest_area_totals,
    ingest.ingest_age_tables,
    ingest.ingest_national_workbooks,
    ingest.ingest_csv_sheets,
    revisions.offence_revision_upsert,
    requests.request_audit_append,
    requests.request_extracts,
    warehouse.external_warehouse_load,
)

# Jobs that can also read from a store.
JOBS = index_by_name(
    briefing.quality_report,
    briefing.kpi_briefing,
    exports.export_analysis_tables,
    exports.named_query_suite,
    exports.chart_datasets,
    dashboard.long_mart,
    dashboard.dashboard_extracts,
    dashboard.dashboard_json_payload,
    dashboard.area_map_records,
    star.star_schema_load,
    star.star_offence_dimension,
    star.star_offence_facts,
    star.star_summary_views,
)

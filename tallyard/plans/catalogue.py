"""Report registry and helpers for querying reports with Spark SQL."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans import (
    area_mix,
    area_statistics,
    areas,
    headlines,
    inventory,
    locations,
    mart,
    national,
    offences,
    offenders,
    outcomes,
    quality,
    reconciliation,
    requests,
    revisions,
    trends,
    year_selector,
)
from tallyard.sources.tables import Source, open_tables

Report = Callable[[SparkSession, Source], DataFrame]


def index_by_name(*reports: Report) -> dict[str, Report]:
    """Return the reports keyed by function name."""
    return {report.__name__: report for report in reports}


# Reports that support both source types: a folder of published tables or a store.
REPORTS = index_by_name(
    trends.statewide_product_trends,
    trends.statewide_descriptive_stats,
    trends.long_term_change,
    trends.product_comparison,
    trends.product_ratio_guard,
    offences.division_trends,
    offences.division_yoy,
    offences.subdivision_change,
    offences.subdivision_movers,
    offences.subdivision_rate_leaders,
    offences.top_subgroups,
    offences.fastest_growing_subgroups,
    offences.offence_hierarchy_rollup,
    outcomes.status_shares,
    outcomes.investigation_status_wide,
    outcomes.family_flag_share,
    offenders.principal_offence_totals,
    offenders.offender_outcome_trends,
    offenders.sex_by_division,
    offenders.age_sex_trends,
    offenders.age_distribution,
    offenders.sex_share,
    offenders.youth_vs_adult,
    offenders.youth_single_age,
    areas.area_latest_snapshot,
    areas.area_league_tables,
    areas.area_yoy,
    areas.area_yoy_movers,
    areas.zone_trends,
    areas.area_profile,
    areas.area_map_layer,
    area_mix.area_offence_mix,
    area_mix.area_dominant_division,
    area_mix.area_mix_heatmap,
    area_mix.area_status_shares,
    area_mix.area_offender_mix,
    area_mix.area_peer_groups,
    area_statistics.area_descriptive_stats,
    area_statistics.count_rate_correlation,
    area_statistics.rate_quartiles_approx,
    area_statistics.like_for_like_index,
    area_statistics.area_trend_forecast,
    national.jurisdiction_ranking,
    national.national_trend_yoy,
    national.national_principal_offences,
    national.home_vs_nation,
    national.product_note,
    locations.location_type_trends,
    inventory.table_inventory,
    quality.quality_profile,
    quality.quality_snapshot,
    quality.quality_scores,
    quality.coverage_by_year,
    quality.coverage_approx,
    reconciliation.region_total_reconciliation,
    reconciliation.detail_total_reconciliation,
    reconciliation.national_total_reconciliation,
    revisions.offence_revision_impact,
    headlines.north_star_metrics,
    headlines.headline_figures,
    mart.mart_offence_datasets,
    mart.mart_area_datasets,
    mart.mart_offender_datasets,
    mart.mart_national_datasets,
    mart.mart_rows,
    year_selector.selected_year_views,
    year_selector.selected_year_cards,
    requests.request_form_options,
)

# Tables available to SQL statements: the reports, plus variants with non-default parameters.
SQL_TABLES = REPORTS | {"top_twenty_subgroups": partial(offences.top_subgroups, n=20)}

# Reports whose inputs exist only in the folder of published tables.
FOLDER_REPORTS = index_by_name(
    national.national_label_normalise,
    national.national_layout_check,
    requests.request_validation,
    requests.request_summaries,
    requests.request_yearly_totals,
    requests.request_history,
)

_SQL_TOKEN_PATTERN = re.compile(
    r"""\b[rR]'[^']*' | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\n]* | /\*.*?\*/
        | \{(?P<report>\w+)\} | [{}]""",
    re.VERBOSE | re.DOTALL,
)


def run_sql(
    spark: SparkSession,
    source: Source,
    statement: str,
    args: Mapping[str, Any] | None = None,
    reused: Iterable[str] = (),
) -> DataFrame:
    """Run Spark SQL in which `{name}` stands for a report: `SELECT * FROM {zone_trends}`.

    `args` binds the values of markers such as `:year`. Braces in strings, quoted names and comments
    are left alone. On shared tables, the reports in `reused` are computed once for all statements.
    """
    if unknown_reports := _find_referenced_reports(statement) - SQL_TABLES.keys():
        raise ValueError(
            f"SQL cannot read a report called {', '.join(sorted(unknown_reports))}."
        )
    tables = open_tables(spark, source)
    report_dfs = {}
    for name in _find_referenced_reports(statement):
        build_report = partial(SQL_TABLES[name], spark, tables)
        report_dfs[name] = (
            tables.once(f"report_{name}", build_report)
            if name in reused
            else build_report()
        )
    template = _SQL_TOKEN_PATTERN.sub(_escaped, statement)
    return spark.sql(
        template if report_dfs else statement, args and dict(args), **report_dfs
    )


def build_sql_reports(statements: Mapping[str, str]) -> dict[str, Report]:
    """Wrap named SQL statements as reports, reusing any report that several of them reference."""
    reference_counts = Counter(
        name
        for statement in statements.values()
        for name in _find_referenced_reports(statement)
    )
    reused = {name for name, count in reference_counts.items() if count > 1}
    return {
        name: partial(run_sql, statement=statement, reused=reused)
        for name, statement in statements.items()
    }


def _find_referenced_reports(statement: str) -> set[str]:
    return {
        match["report"]
        for match in _SQL_TOKEN_PATTERN.finditer(statement)
        if match["report"]
    }


def _escaped(part: re.Match) -> str:
    return part[0] if part["report"] else part[0].replace("{", "{{").replace("}", "}}")

"""SQL queries over the reports that supply data for the charts and the web dashboard."""

from tallyard.functions.classes import ADULT_BAND, YOUTH_BAND
from tallyard.products import (
    HOME_STATE,
    INCIDENTS,
    NATION,
    OFFENCES,
    OFFENDER_INCIDENTS,
    Product,
)
from tallyard.sources.workbooks import (
    ALL_AGES,
    HOME_SHEET,
    NATION_SHEET,
    PERSONS,
    STATES_SHEET,
    YOUTH_AGES,
)


def _product_subquery(product: Product, report_name: str) -> str:
    """Build a subquery that filters a report to one product."""
    return f"(SELECT * EXCEPT (product) FROM {{{report_name}}} WHERE product = '{product.name}')"


def _latest_year_subquery(relation: str) -> str:
    """Build a subquery that filters a report or subquery to its latest year."""
    return (
        f"(WITH dated AS (SELECT * FROM {relation}) "
        "SELECT * FROM dated WHERE year = (SELECT max(year) FROM dated))"
    )


def _sum_count_where(condition: str) -> str:
    """Build a pivot expression that sums `measure_count` for matching rows, defaulting to 0."""
    return f"coalesce(sum(measure_count) FILTER (WHERE {condition}), 0)"


_OFFENCE_TREND = _product_subquery(OFFENCES, "statewide_product_trends")
_INCIDENT_TREND = _product_subquery(INCIDENTS, "statewide_product_trends")
_OFFENDER_TREND = _product_subquery(OFFENDER_INCIDENTS, "statewide_product_trends")
_SEX_PIVOT_COLUMNS = ", ".join(
    _sum_count_where(f"lower(sex) = '{sex}'") + f" AS {sex}"
    for sex in ("males", "females")
)
_HOME_DIVISIONS = f"""
    SELECT release_id, position_no, principal_offence, offender_count, rate_per_100000_age_10_plus
    FROM {{national_principal_offences}}
    WHERE source_table = '{STATES_SHEET}' AND jurisdiction = '{HOME_STATE}'
      AND offence_level = 'division'"""

# Each result includes the year, rank or band number that its chart uses as a sort key.
CHART_QUERIES = {
    "01_offence_trend": f"SELECT year, measure_count, rate_per_100000 FROM {_OFFENCE_TREND}",
    "02_offence_change": f"SELECT year, yoy_pct FROM {_OFFENCE_TREND} WHERE yoy_pct IS NOT NULL",
    "03_division_lines": f"""
        SELECT year, offence_division, measure_count FROM {_product_subquery(OFFENCES, "division_trends")}""",
    "04_division_mix": f"""
        SELECT year, offence_division, measure_count, share_pct
        FROM {_latest_year_subquery(_product_subquery(OFFENCES, "division_trends"))}""",
    "05_subdivision_movers": """
        SELECT rank_no, offence_subdivision, change_pct FROM {subdivision_movers}""",
    "06_top_area_counts": """
        SELECT rank_no, year, local_government_area, metro_regional, measure_count
        FROM {area_league_tables} WHERE list_name = 'offence_count' AND rank_no <= 15""",
    "07_top_area_rates": """
        SELECT rank_no, year, local_government_area, metro_regional, rate_per_100000
        FROM {area_league_tables} WHERE list_name = 'offence_rate' AND rank_no <= 15""",
    "08_count_against_rate": f"""
        SELECT local_government_area, metro_regional, measure_count, rate_per_100000
        FROM {_product_subquery(OFFENCES, "area_latest_snapshot")}""",
    "09_zones": "SELECT year, metro_regional, measure_count, avg_rate FROM {zone_trends}",
    "10_area_risers": """
        SELECT rank_no, year, local_government_area, yoy_pct
        FROM {area_yoy_movers} WHERE direction = 'rise' AND rank_no <= 12""",
    "11_top_subgroups": """
        SELECT rank_no, year, offence_subgroup, measure_count
        FROM {top_subgroups} WHERE rank_no <= 12""",
    "12_investigation_status": "SELECT * EXCEPT (measure_count) FROM {investigation_status_wide}",
    "13_family_flag": f"""
        SELECT year,
               {_sum_count_where("lower(family_incident_flag) = 'family related'")} AS family_related,
               {_sum_count_where("lower(family_incident_flag) != 'family related'")} AS other
        FROM {_product_subquery(OFFENCES, "family_flag_share")} GROUP BY year""",
    "14_area_heatmap": """
        SELECT local_government_area, short_label, share_pct FROM {area_mix_heatmap}""",
    "15_rolling_mean": f"SELECT year, measure_count, avg_3yr FROM {_OFFENCE_TREND}",
    "16_products": """
        SELECT * EXCEPT (offences_per_incident, offenders_per_incident)
        FROM {product_comparison}""",
    "17_incident_trend": f"SELECT year, measure_count FROM {_INCIDENT_TREND}",
    "18_charge_status": f"SELECT * FROM {_latest_year_subquery(_product_subquery(INCIDENTS, 'status_shares'))}",
    "19_offender_trend": f"SELECT year, measure_count FROM {_OFFENDER_TREND}",
    "20_offender_sex": f"SELECT year, {_SEX_PIVOT_COLUMNS} FROM {{sex_share}} GROUP BY year",
    "21_offender_ages": "SELECT * EXCEPT (males, females) FROM {age_distribution}",
    "22_youth_and_adults": f"""
        SELECT year, {_sum_count_where(f"age_band = '{YOUTH_BAND}'")} AS youth,
               {_sum_count_where(f"age_band = '{ADULT_BAND}'")} AS adults
        FROM (SELECT *, known_age_count AS measure_count FROM {{youth_vs_adult}}) GROUP BY year""",
    "23_youth_ages": f"""
        SELECT year, age, {_SEX_PIVOT_COLUMNS} FROM {_latest_year_subquery("{youth_single_age}")} GROUP BY year, age""",
    "24_jurisdiction_rates": f"""
        SELECT release_id, rank_no, jurisdiction, rate_per_100000_age_10_plus
        FROM {{jurisdiction_ranking}}
        WHERE age_group = '{ALL_AGES}' AND jurisdiction != '{NATION}'""",
    "25_home_and_nation_rates": f"""
        SELECT release_id, jurisdiction, financial_year, rate_per_100000_age_10_plus
        FROM {{national_trend_yoy}} WHERE age_group = '{ALL_AGES}' AND sex = '{PERSONS}'""",
    "26_home_principal_offences": _HOME_DIVISIONS,
    "27_unique_youth": f"""
        SELECT release_id, jurisdiction, financial_year, offender_count, is_latest
        FROM {{national_trend_yoy}}
        WHERE age_group = '{YOUTH_AGES}'
          AND (jurisdiction = '{HOME_STATE}' OR (is_latest AND jurisdiction != '{NATION}'))""",
}

PAYLOAD_QUERIES = {
    "offence_trend": f"SELECT * FROM {_OFFENCE_TREND}",
    "incident_trend": f"SELECT * FROM {_INCIDENT_TREND}",
    "offender_trend": f"SELECT * FROM {_OFFENDER_TREND}",
    "products": "SELECT * FROM {product_comparison}",
    "divisions": f"SELECT * FROM {_product_subquery(OFFENCES, 'division_trends')}",
    "subdivisions": "SELECT * FROM {subdivision_change}",
    "subgroups": "SELECT * FROM {top_subgroups}",
    "investigation_status": f"SELECT * FROM {_product_subquery(OFFENCES, 'status_shares')}",
    "charge_status": f"SELECT * FROM {_product_subquery(INCIDENTS, 'status_shares')}",
    "family_flag": f"SELECT * FROM {_product_subquery(OFFENCES, 'family_flag_share')}",
    "areas": "SELECT * FROM {area_profile}",
    "area_map": "SELECT * FROM {area_map_layer}",
    "area_change": "SELECT * FROM {area_yoy}",
    "area_mix": "SELECT * FROM {area_offence_mix}",
    "area_offenders": """
        SELECT year, police_region, local_government_area, metro_regional,
               alleged_offender_incidents, alleged_offender_incidents_rate
        FROM {area_profile}
        WHERE coalesce(alleged_offender_incidents, alleged_offender_incidents_rate) IS NOT NULL""",
    "zones": "SELECT * FROM {zone_trends}",
    "age_and_sex": "SELECT * FROM {age_sex_trends}",
    "sex": "SELECT * FROM {sex_share}",
    "youth_and_adults": "SELECT * FROM {youth_vs_adult}",
    "youth_ages": "SELECT * FROM {youth_single_age}",
    "principal_offences": "SELECT * FROM {principal_offence_totals}",
    "quality_tables": "SELECT * FROM {quality_profile}",
    "quality_scores": """
        SELECT DISTINCT completeness, validity, uniqueness, consistency, timeliness, overall
        FROM {quality_scores}""",
    "jurisdictions": f"SELECT * FROM {{jurisdiction_ranking}} WHERE age_group = '{ALL_AGES}'",
    "youth_by_jurisdiction": f"""
        SELECT * FROM {{jurisdiction_ranking}} WHERE age_group = '{YOUTH_AGES}'""",
    "home_vs_nation": "SELECT * FROM {home_vs_nation}",
    "nation_trend": f"SELECT * FROM {{national_trend_yoy}} WHERE source_table = '{NATION_SHEET}'",
    "home_trend": f"""
        SELECT * FROM {{national_trend_yoy}}
        WHERE source_table = '{HOME_SHEET}' AND sex = '{PERSONS}'""",
    "home_by_sex": f"""
        SELECT * FROM {{national_trend_yoy}} WHERE source_table = '{HOME_SHEET}' AND is_latest""",
    "home_youth_trend": f"""
        SELECT * FROM {{national_trend_yoy}}
        WHERE age_group = '{YOUTH_AGES}' AND jurisdiction = '{HOME_STATE}'""",
    "home_principal_offences": _HOME_DIVISIONS,
    "product_note": "SELECT * FROM {product_note}",
}

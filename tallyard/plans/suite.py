"""Standard SQL queries run against the reports for the yearly analysis, keyed by title."""

import re

from tallyard.products import HOME_STATE, INCIDENTS, NATION, OFFENCES
from tallyard.sources.workbooks import ALL_AGES, HOME_SHEET, STATES_SHEET, YOUTH_AGES

MAX_SLUG_LENGTH = 50

STATEMENTS = {
    "Recorded offences by year": f"""
        SELECT year, measure_count, rate_per_100000 FROM {{statewide_product_trends}}
        WHERE product = '{OFFENCES.name}' ORDER BY year""",
    "Yearly change by offence division": """
        SELECT * EXCEPT (prev_count) FROM {division_yoy}
        ORDER BY year, yoy_pct DESC, offence_division""",
    "Long-term change of the larger offence subdivisions": """
        SELECT offence_division, offence_subdivision, start_count, end_count, change_count,
               round(change_pct, 1) AS change_pct
        FROM {subdivision_change} WHERE start_count >= 1000
        ORDER BY change_pct DESC, offence_division, offence_subdivision""",
    "Areas with the most offences": """
        SELECT * EXCEPT (list_name, row_no) FROM {area_league_tables}
        WHERE list_name = 'offence_count' ORDER BY rank_no""",
    "Areas with the highest offence rates": """
        SELECT * EXCEPT (list_name, row_no) FROM {area_league_tables}
        WHERE list_name = 'offence_rate' ORDER BY rank_no""",
    "Areas where offences rose most": """
        SELECT * EXCEPT (direction) FROM {area_yoy_movers}
        WHERE direction = 'rise' ORDER BY rank_no""",
    "Leading offence division of each area": """
        SELECT * FROM {area_dominant_division}
        ORDER BY share_pct DESC, measure_count DESC, local_government_area, offence_division""",
    "Metropolitan and regional areas compared": """
        SELECT year, metro_regional, areas, measure_count, round(avg_rate, 1) AS avg_rate,
               round(min_rate, 1) AS min_rate, round(max_rate, 1) AS max_rate
        FROM {zone_trends} ORDER BY year, metro_regional""",
    "Most common offence subgroups": """
        SELECT * FROM {top_twenty_subgroups} ORDER BY rank_no""",
    "Fastest-growing offence subgroups": """
        SELECT * FROM {fastest_growing_subgroups} ORDER BY rank_no""",
    "Share of each offence division": f"""
        SELECT year, offence_division, measure_count, share_pct FROM {{division_trends}}
        WHERE product = '{OFFENCES.name}' ORDER BY year, share_pct DESC, offence_division""",
    "Share of each investigation status": f"""
        SELECT * EXCEPT (product) FROM {{status_shares}}
        WHERE product = '{OFFENCES.name}' ORDER BY year, share_pct DESC, status""",
    "Share of family-related offences": f"""
        SELECT year, family_incident_flag, measure_count, rate_per_100000,
               round(share_pct, 1) AS share_pct
        FROM {{family_flag_share}} WHERE product = '{OFFENCES.name}'
        ORDER BY year, family_incident_flag""",
    "Faults in the recorded-offence sheets": """
        SELECT * FROM {quality_snapshot} ORDER BY table_name""",
    "Offence subgroups covered per year": """
        SELECT year, subgroups FROM {coverage_by_year} ORDER BY year""",
    "Areas covered per year": """
        SELECT year, areas FROM {coverage_by_year} ORDER BY year""",
    "Criminal incidents by year": f"""
        SELECT year, measure_count, rate_per_100000 FROM {{statewide_product_trends}}
        WHERE product = '{INCIDENTS.name}' ORDER BY year""",
    "The three state products side by side": """
        SELECT * FROM {product_comparison} ORDER BY year""",
    "Charge status in the latest year": f"""
        WITH charges AS (SELECT * FROM {{status_shares}} WHERE product = '{INCIDENTS.name}')
        SELECT * EXCEPT (product) FROM charges WHERE year = (SELECT max(year) FROM charges)
        ORDER BY measure_count DESC, status""",
    "Principal offences of alleged offenders in the latest year": """
        SELECT * EXCEPT (is_latest) FROM {principal_offence_totals} WHERE is_latest
        ORDER BY measure_count DESC, offence_division, offence_subdivision""",
    "Ages of alleged offenders in the latest year": """
        WITH ages AS (SELECT * FROM {age_sex_trends})
        SELECT year, age_group, sum(measure_count) AS measure_count FROM ages
        WHERE year = (SELECT max(year) FROM ages)
        GROUP BY ALL ORDER BY measure_count DESC, age_group""",
    "Male and female shares of alleged offenders": """
        SELECT * FROM {sex_share} ORDER BY year, sex""",
    "Youth and adults, unknown ages as adults": """
        SELECT year, age_band, all_ages_count FROM {youth_vs_adult} ORDER BY year, age_band""",
    "Youth by single age in the latest year": """
        WITH youth AS (SELECT * FROM {youth_single_age})
        SELECT * FROM youth WHERE year = (SELECT max(year) FROM youth) ORDER BY sex, age""",
    "Areas with the highest alleged offender rates": """
        SELECT * EXCEPT (list_name, row_no) FROM {area_league_tables}
        WHERE list_name = 'offender_rate' ORDER BY rank_no""",
    "Unique offenders by jurisdiction": f"""
        SELECT * EXCEPT (age_group) FROM {{jurisdiction_ranking}} WHERE age_group = '{ALL_AGES}'
        ORDER BY release_id, rate_per_100000_age_10_plus DESC, jurisdiction""",
    "Unique offenders of the home state by sex": f"""
        SELECT release_id, financial_year, year_end, sex, offender_count,
               rate_per_100000_age_10_plus
        FROM {{national_trend_yoy}} WHERE source_table = '{HOME_SHEET}'
        ORDER BY release_id, year_end, sex""",
    "Unique offenders of the nation": f"""
        SELECT release_id, financial_year, year_end, offender_count, rate_per_100000_age_10_plus
        FROM {{national_trend_yoy}} WHERE jurisdiction = '{NATION}' AND age_group = '{ALL_AGES}'
        ORDER BY release_id, year_end""",
    "Home state against the nation": """
        SELECT * FROM {home_vs_nation} ORDER BY release_id""",
    "Principal offences of the home state's unique offenders": f"""
        SELECT release_id, position_no, principal_offence, offender_count,
               rate_per_100000_age_10_plus
        FROM {{national_principal_offences}}
        WHERE source_table = '{STATES_SHEET}' AND jurisdiction = '{HOME_STATE}'
          AND offence_level = 'division'
        ORDER BY release_id, position_no""",
    "Unique youth offenders by jurisdiction": f"""
        SELECT * EXCEPT (age_group) FROM {{jurisdiction_ranking}} WHERE age_group = '{YOUTH_AGES}'
        ORDER BY release_id, offender_count DESC, jurisdiction""",
    "Unique youth offenders of the home state": f"""
        SELECT release_id, financial_year, year_end, offender_count, rate_per_100000_age_10_plus
        FROM {{national_trend_yoy}}
        WHERE jurisdiction = '{HOME_STATE}' AND age_group = '{YOUTH_AGES}'
        ORDER BY release_id, year_end""",
}


def export_name(number: int, title: str) -> str:
    """Build the export name for a query result, e.g. 'sql_04_areas_with_the_most_offences'."""
    slug = "_".join(re.findall(r"[^\W_]+", title.lower()))
    return f"sql_{number:02d}_{slug[:MAX_SLUG_LENGTH]}"

"""Explicit schemas for the published tables. Schemas are never inferred from the data."""

from collections.abc import Mapping

AREA = "local_government_area"
OFFENCE_LEVELS = ("offence_division", "offence_subdivision", "offence_subgroup")

PUBLISHED_SCHEMAS = {
    "lga_offences": {
        "year": "int",
        "year_ending": "string",
        "local_government_area": "string",
        "suburb": "string",
        "offence_division": "string",
        "offence_subdivision": "string",
        "offence_subgroup": "string",
        "investigation_status": "string",
        "family_incident_flag": "string",
        "offence_count": "string",
        "rate_per_100_000_population": "string",
        "published_at": "timestamp_ntz",
    },
    "lga_incidents": {
        "year": "int",
        "year_ending": "string",
        "local_government_area": "string",
        "suburb": "string",
        "offence_division": "string",
        "offence_subdivision": "string",
        "offence_subgroup": "string",
        "charge_status": "string",
        "family_incident_flag": "string",
        "incidents_recorded": "string",
        "rate_per_100_000_population": "string",
    },
    "lga_offenders": {
        "year": "int",
        "year_ending": "string",
        "local_government_area": "string",
        "suburb": "string",
        "offence_division": "string",
        "offence_subdivision": "string",
        "offence_group": "string",
        "sex": "string",
        "outcome": "string",
        "alleged_offender_incidents": "string",
        "rate_per_100_000_population_10_years_and_older": "string",
    },
    "lga_totals": {
        "row_no": "bigint",
        "product": "string",
        "year": "int",
        "year_ending": "string",
        "police_region": "string",
        "local_government_area": "string",
        "measure_count": "string",
        "rate_per_100_000_population": "string",
    },
    "offenders_age_sex": {
        "year": "int",
        "police_region": "string",
        "sex": "string",
        "age_group": "string",
        "alleged_offender_incidents": "string",
        "rate_per_100_000_population_10_years_and_older": "string",
    },
    "youth_metrics": {
        "year": "int",
        "police_region": "string",
        "sex": "string",
        "age_group": "string",
        "category": "string",
        "metric_value": "string",
    },
    "lga_places": {
        "local_government_area": "string",
        "latitude": "double",
        "longitude": "double",
        "metro_listed": "boolean",
        "off_map": "boolean",
    },
    "label_aliases": {"spelling": "string", "kind": "string", "canonical": "string"},
    "sheet_rows": {
        "release_id": "bigint",
        "workbook": "string",
        "sheet": "string",
        "row_idx": "int",
        "cells": "array<string>",
    },
    "request_forms": {
        "form_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "request_type": "string",
        "offence_category": "string",
        "lga": "string",
        "start_year": "int",
        "end_year": "int",
        "output_format": "string",
        "wants_file": "boolean",
    },
    "data_requests": {
        "request_id": "string",
        "requested_at": "timestamp_ntz",
        "request_type": "string",
        "offence_category": "string",
        "lga": "string",
        "start_year": "int",
        "end_year": "int",
        "output_format": "string",
        "status": "string",
        "row_count": "bigint",
        "summary": "string",
    },
    "source_files": {
        "fetch_id": "bigint",
        "file_name": "string",
        "source_key": "string",
        "dataset_name": "string",
        "publisher": "string",
        "licence": "string",
        "catalogue_url": "string",
        "reporting_period": "string",
        "publication_date": "date",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())

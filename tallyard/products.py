"""The four statistical products, and the rule that keeps unlike products apart.

The three state products count events in years ending March. They may be set side by side and
divided by one another. The national product counts people in financial years, so a union or a
ratio with a state product would be a number without meaning; such a plan is refused while it is
being built, before any job runs.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.reshape import union_by_name

HOME_STATE = "Corvale"
NATION = "Merovia"


@dataclass(frozen=True)
class Product:
    """What a measure counts, over which period, and what it may be compared with."""

    name: str
    unit: str
    period_basis: str
    comparability_class: str
    caveat: str

    @property
    def column(self) -> str:
        """The name of the product's count where products stand side by side."""
        return self.name.lower().replace(" ", "_")


@dataclass(frozen=True)
class StateProduct(Product):
    """A product published as suburb-level detail and as area totals."""

    detail_table: str
    totals_table: str


OFFENCES = StateProduct(
    name="Recorded offences",
    unit="offences",
    period_basis="Year ending March",
    comparability_class="state events",
    caveat="Counts are offences, not events: one incident can involve several offences.",
    detail_table="lga_offences",
    totals_table="lga_offence_totals",
)
INCIDENTS = StateProduct(
    name="Criminal incidents",
    unit="incidents",
    period_basis="Year ending March",
    comparability_class="state events",
    caveat="Counts are incidents, a separate product that must not be added to offences.",
    detail_table="lga_incidents",
    totals_table="lga_incident_totals",
)
OFFENDER_INCIDENTS = StateProduct(
    name="Alleged offender incidents",
    unit="incidents with an alleged offender",
    period_basis="Year ending March",
    comparability_class="state events",
    caveat="Counts are allegations, not convictions, and one person can be counted many times.",
    detail_table="lga_offenders",
    totals_table="lga_offender_totals",
)
UNIQUE_OFFENDERS = Product(
    name="Unique offenders",
    unit="people",
    period_basis="Financial year",
    comparability_class="national people",
    caveat="Counts are people per financial year and are not comparable with state products.",
)

STATE_PRODUCTS = (OFFENCES, INCIDENTS, OFFENDER_INCIDENTS)
PRODUCTS = (*STATE_PRODUCTS, UNIQUE_OFFENDERS)


class IncomparableProductsError(ValueError):
    """A plan would combine measures of different comparability classes."""


def are_comparable(*products: Product) -> bool:
    """Whether all the products belong to one comparability class."""
    return len({product.comparability_class for product in products}) <= 1


def require_comparable(*products: Product) -> None:
    """Raise `IncomparableProductsError` unless the products may be combined."""
    if not are_comparable(*products):
        described = " with ".join(
            f"{p.name} ({p.unit}; {p.period_basis})" for p in products
        )
        raise IncomparableProductsError(
            f"Cannot combine {described}: units and periods differ."
        )


def union_products(frames: Mapping[Product, DataFrame]) -> DataFrame:
    """Union the rows of comparable products, told apart by a leading `product` column."""
    require_comparable(*frames)
    return union_by_name(
        rows.select(F.lit(product.name).alias("product"), "*")
        for product, rows in frames.items()
    )


def product_ratio(numerator: Product, denominator: Product) -> Column:
    """The ratio of two comparable products' count columns; null for a zero divisor."""
    require_comparable(numerator, denominator)
    return F.try_divide(numerator.column, denominator.column)


def get_totals_table(product_name: str) -> Column:
    """The table for the area totals of the product named in a column; one more for unknowns."""
    known = " ".join(f"WHEN '{p.name}' THEN '{p.totals_table}'" for p in STATE_PRODUCTS)
    return F.expr(f"CASE {product_name} {known} ELSE 'lga_other_totals' END")

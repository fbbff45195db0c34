"""Column roles of the policy panel.

A :class:`PanelSpec` names the key, the measure families and the value domains
of a panel, so no operator hard-codes a dataset's column names.  The default
spec describes the daily government-response panel: one row per country or
region and day, ordinal policy levels, scope flags, spending amounts,
vaccination measures, cumulative outcomes and composite indexes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw columns of the daily feed, in file order, with their declared types.
# Policy headers are "<code>_<description>" with the description's words
# joined by underscores (V2E_Education is the one header without a description).
RAW_COLUMNS: tuple[tuple[str, str], ...] = (
    ("CountryCode", "string"),
    ("CountryName", "string"),
    ("RegionName", "string"),
    ("RegionCode", "string"),
    ("Jurisdiction", "string"),
    ("Date", "int"),
    ("C1M_School_closing", "int"),
    ("C1M_Flag", "int"),
    ("C2M_Workplace_closing", "int"),
    ("C2M_Flag", "int"),
    ("C3M_Cancel_public_events", "int"),
    ("C3M_Flag", "int"),
    ("C4M_Restrictions_on_gatherings", "int"),
    ("C4M_Flag", "int"),
    ("C5M_Close_public_transport", "int"),
    ("C5M_Flag", "int"),
    ("C6M_Stay_at_home_requirements", "int"),
    ("C6M_Flag", "int"),
    ("C7M_Restrictions_on_internal_movement", "int"),
    ("C7M_Flag", "int"),
    ("C8EV_International_travel_controls", "int"),
    ("E1_Income_support", "int"),
    ("E1_Flag", "int"),
    ("E2_Debt_or_contract_relief", "int"),
    ("H1_Public_information_campaigns", "int"),
    ("H1_Flag", "int"),
    ("H2_Testing_policy", "int"),
    ("H3_Contact_tracing", "int"),
    ("H6M_Facial_coverings", "int"),
    ("H6M_Flag", "int"),
    ("H7_Vaccination_policy", "int"),
    ("H7_Flag", "int"),
    ("H8M_Protection_of_elderly_people", "int"),
    ("H8M_Flag", "int"),
    ("V1_Vaccine_prioritisation_summary", "int"),
    ("V2A_Vaccine_availability_summary", "int"),
    ("V2D_Medically_clinically_vulnerable", "int"),
    ("V2E_Education", "int"),
    ("V2F_Frontline_workers_non_healthcare", "int"),
    ("V2G_Frontline_workers_healthcare", "int"),
    ("V3_Vaccine_financial_support_summary", "int"),
    ("V4_Mandatory_vaccination_summary", "int"),
    ("E3_Fiscal_measures", "double"),
    ("E4_International_support", "double"),
    ("H4_Emergency_investment_in_healthcare", "double"),
    ("H5_Investment_in_vaccines", "double"),
    ("V2B_Vaccine_age_eligibility_general", "string"),
    ("V2C_Vaccine_age_eligibility_at_risk", "string"),
    ("ConfirmedCases", "bigint"),
    ("ConfirmedDeaths", "bigint"),
    ("MajorityVaccinated", "string"),
    ("PopulationVaccinated", "double"),
    ("StringencyIndex_Average", "double"),
    ("GovernmentResponseIndex_Average", "double"),
    ("ContainmentHealthIndex_Average", "double"),
    ("EconomicSupportIndex", "double"),
    ("ingested_at", "timestamp_ntz"),
)

# Highest level of each ordinal policy; every level runs from 0 to this value.
TOP_LEVEL: dict[str, int] = {
    "C1M": 3, "C2M": 3, "C6M": 3, "H2": 3, "H8M": 3, "V2A": 3,
    "C3M": 2, "C5M": 2, "C7M": 2, "E1": 2, "E2": 2, "H1": 2, "H3": 2,
    "V1": 2, "V2D": 2, "V2E_Education": 2, "V2F": 2, "V2G": 2,
    "C4M": 4, "C8EV": 4, "H6M": 4,
    "H7": 5, "V3": 5,
    "V4": 1,
}

# Policy families by short column name.
FAMILIES: dict[str, tuple[str, ...]] = {
    "containment": ("C1M", "C2M", "C3M", "C4M", "C5M", "C6M", "C7M", "C8EV"),
    "health": ("H1", "H2", "H3", "H4", "H5", "H6M", "H7", "H8M"),
    "economic": ("E1", "E2", "E3", "E4"),
    "vaccination": ("V1", "V2A", "V2B", "V2C", "V2D", "V2E_Education", "V2F", "V2G", "V3", "V4"),
}

# Composite indexes, in panel order.
INDEXES: tuple[str, ...] = (
    "StringencyIndex_Average",
    "GovernmentResponseIndex_Average",
    "ContainmentHealthIndex_Average",
    "EconomicSupportIndex",
)

# Short labels of the indexes, used in bin and category names.
INDEX_LABELS: dict[str, str] = {
    "StringencyIndex_Average": "SI",
    "GovernmentResponseIndex_Average": "GI",
    "ContainmentHealthIndex_Average": "CI",
    "EconomicSupportIndex": "EI",
}

# Spending amounts in USD: 0 means none reported, null means not reported.
SPENDING: tuple[str, ...] = ("E3", "E4", "H4", "H5")

# Flags that mark a measure as general (1) rather than targeted (0).
SCOPE_FLAGS: tuple[str, ...] = (
    "C1M_Flag", "C2M_Flag", "C3M_Flag", "C4M_Flag", "C5M_Flag", "C6M_Flag",
    "C7M_Flag", "H1_Flag", "H6M_Flag", "H8M_Flag",
)
# Flags with another meaning (sector, cost), exempt from the scope filter.
OTHER_FLAGS: tuple[str, ...] = ("E1_Flag", "H7_Flag")

OUTCOMES: tuple[str, ...] = ("ConfirmedCases", "ConfirmedDeaths")
VACCINATION_STATUS: tuple[str, ...] = ("MajorityVaccinated", "PopulationVaccinated")
MAJORITY_VACCINATED_VALUES: tuple[str, ...] = ("NV", "V")

# Descriptive columns that the clean panel leaves out.
DESCRIPTIVE: tuple[str, ...] = ("CountryName", "RegionName", "Jurisdiction", "ingested_at")

# Country covariates joined for rates and models.
COVARIATES: tuple[str, ...] = (
    "Population", "GDP_Per_Capita", "Hospital_Beds_Per_Thousand", "Life_Expectancy",
)


def short_name(raw: str) -> str:
    """Short column name: a name with two or more underscores is cut before
    its first underscore (``C1M_School_closing`` -> ``C1M``); names with at most
    one underscore (``C1M_Flag``, ``V2E_Education``) stay whole."""
    return raw.split("_", 1)[0] if raw.count("_") >= 2 else raw


@dataclass(frozen=True)
class PanelSpec:
    """Roles of the panel's columns.

    ``entity`` is the country code, ``region`` the optional region code (null on
    national rows), ``date`` the day and ``version`` the load timestamp that
    orders revisions of one record.
    """

    raw_columns: tuple[tuple[str, str], ...] = RAW_COLUMNS
    entity: str = "CountryCode"
    region: str = "RegionCode"
    date: str = "Date"
    version: str = "ingested_at"
    families: dict = field(default_factory=lambda: dict(FAMILIES))
    indexes: tuple[str, ...] = INDEXES
    spending: tuple[str, ...] = SPENDING
    scope_flags: tuple[str, ...] = SCOPE_FLAGS
    other_flags: tuple[str, ...] = OTHER_FLAGS
    outcomes: tuple[str, ...] = OUTCOMES
    vaccination: tuple[str, ...] = VACCINATION_STATUS
    descriptive: tuple[str, ...] = DESCRIPTIVE
    top_level: dict = field(default_factory=lambda: dict(TOP_LEVEL))

    # --- raw layout -----------------------------------------------------
    @property
    def raw_schema(self) -> T.StructType:
        ddl = ", ".join(f"`{n}` {t}" for n, t in self.raw_columns)
        return T._parse_datatype_string(ddl)

    @property
    def raw_names(self) -> list[str]:
        return [n for n, _ in self.raw_columns]

    def raw_type(self, name: str) -> str:
        return dict(self.raw_columns)[name]

    # --- clean layout ---------------------------------------------------
    @property
    def key(self) -> tuple[str, str, str]:
        return (self.entity, self.region, self.date)

    @property
    def clean_columns(self) -> list[tuple[str, str, str]]:
        """(raw name, short name, type) of the clean panel's columns, in order."""
        out = []
        for raw, typ in self.raw_columns:
            if raw in self.descriptive:
                continue
            out.append((raw, short_name(raw), "date" if raw == self.date else typ))
        return out

    @property
    def clean_names(self) -> list[str]:
        return [s for _, s, _ in self.clean_columns]

    @property
    def measures(self) -> list[str]:
        """Clean columns other than the key."""
        return [s for s in self.clean_names if s not in self.key]

    @property
    def numeric_measures(self) -> list[str]:
        return [s for _, s, t in self.clean_columns
                if s not in self.key and t in ("int", "bigint", "double")]

    @property
    def string_measures(self) -> list[str]:
        return [s for _, s, t in self.clean_columns if s not in self.key and t == "string"]

    @property
    def flags(self) -> list[str]:
        return [s for s in self.clean_names if s.endswith("_Flag")]

    @property
    def ordinals(self) -> list[str]:
        return [s for s in self.clean_names if s in self.top_level]

    @property
    def order(self) -> tuple[str, str, str]:
        """Panel order: entity, then region with null first, then date."""
        return self.key


DEFAULT_SPEC = PanelSpec()

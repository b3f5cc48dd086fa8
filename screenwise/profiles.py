"""Cleaning and recode rules, as data.

* ``county``   - the maintained pipeline (default): year-month-day dates,
  learned levels, TB-screened records only.
* ``national`` - the national monitoring rules: month-day-year dates, or else
  year-month-day ones, fewer recodes, no TB or self-test filter, the patient
  key kept.
* ``quarter``  - a new quarter of the national extract, ready for the model:
  national rules, month-day-year dates only, marital status as the model
  spells it.

Substring rules deliberately over-match (``fishermen`` contains ``men``); the
rule lists below are the published ones and are kept as they are.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from screenwise.functions.recode import Rule, has, is_, is_lower, missing

# --- county profile recodes -------------------------------------------------

# Key population: substring rules on the lower-cased text, then blank -> GP.
KEY_POPULATION = [
    Rule("MSM", (has("msm", "men"),)),
    Rule("SW", (has("sw", "sex"),)),
    Rule("PWID", (has("pwid", "drugs"),)),
    Rule("GP", (is_lower("", " ", "n/a"), missing())),
]
KEY_POPULATION_DEFAULT = "OtherKP"

# Marital status, with an age guard for the single / minor split.
MARITAL_STATUS = [
    Rule("Married", (has("married", "cohabit", "partner"),)),
    Rule("Single", (has("single", "never"),), guard=("age", ">=", 15)),
    Rule("Minor", (has("single", "never", "unknown"), is_("")), guard=("age", "<", 15)),
    Rule("Divorced", (has("divorced", "separated"),)),
    Rule("Widowed", (has("widow"),)),
    Rule("Polygamous", (has("poly"),)),
]

# Disability: these exact texts mean "Not Disabled"; everything else, null
# included, is "Disabled".
NOT_DISABLED_TEXTS = ["<NA>", "", "No", "C: Couple (includes polygamous)", "I: Individual"]
DISABILITY = [Rule("Not Disabled", (is_(*NOT_DISABLED_TEXTS),))]
DISABILITY_DEFAULT = "Disabled"

TESTED_AS = [Rule("Couple", (has("couple"),))]
TESTED_AS_DEFAULT = "Individual"

# Entry point service groups, first match wins.
ENTRY_POINT = [
    Rule("CCC", (has("ccc", "comprehensive"),)),
    Rule("MTC", (has("pmtct", "pnc", "mch", "maternity", "anc", "mother", "cwc"),)),
    Rule("HB", (has("home", "hbtc"),)),
    Rule("IPD", (has("inpatient", "ipd"),)),
    Rule("OPD", (has("outpatient", "opd", "pitc"),)),
    Rule("MOBILE", (has("mobile", "outreach"),)),
    Rule("PEDS", (has("ped", "peadiatric"),)),
    Rule("TB", (has("tb"),)),
    Rule("VCT", (has("vct", "voluntary"),)),
    Rule("VMMC", (has("vmmc"),)),
]

# Testing strategy groups, first match wins.
STRATEGY = [
    Rule("HB", (has("hb", "home based"),)),
    Rule("HP", (has("ipd", "hp", "opd", "mch", "maternity"),)),
    Rule("VCT", (has("vct", "vi", "vs", "non provider"),)),
    Rule("NP", (has("np"),)),
    Rule("MOBILE", (has("mobile"),)),
    Rule("PITC", (has("pitc"),)),
    Rule("PNS", (has("pns"),)),
]

# TB screening.
TB_SCREENING = [
    Rule("Presumed TB", (has("tb rx", "tbrx", "tb confirmed", "prtb", "presumed tb", "on tb treatment"),)),
    Rule("No Presumed TB", (has("no tb", "no signs"),)),
]

SELF_TESTED = [
    Rule("Yes", (is_("1", "Yes"),)),
    Rule("No", (is_("0", "No"),)),
]

# --- national profile recodes -----------------------------------------------

# Only the literal text "NULL" becomes GP; other values pass through.
KEY_POPULATION_NATIONAL = [Rule("GP", (is_("NULL"),))]

MARITAL_STATUS_NATIONAL = [
    Rule("polygamous", (has("poly"),)),
    Rule("married", (has("married", "cohabit"),)),
    Rule("divorced", (has("divorc", "separat"),)),
    Rule("single", (has("single"),)),
    Rule("widowed", (has("widow"),)),
]

ENTRY_POINT_NATIONAL = [
    Rule("CCC", (has("ccc", "comprehensive"),)),
    Rule("MTC", (has("pmtct", "pnc", "mch", "maternity", "anc", "mother", "cwc", "family", "fp"),)),
    Rule("HB", (has("home", "hbtc"),)),
    Rule("IPD", (has("inpatient", "ipd"),)),
    Rule("OPD", (has("outpatient", "opd", "pitc"),)),
    Rule("MOBILE", (has("mobile", "outreach"),)),
    Rule("PEDS", (has("ped", "peadiatric"),)),
    Rule("TB", (has("tb"),)),
    Rule("VCT", (has("vct", "voluntary"),)),
    Rule("VMMC", (has("vmmc"),)),
    Rule("PNS", (has("pns"),)),
]

# --- serving recodes (applied to submitted forms before scoring) -------------

REQUEST_RECODES = {
    "key_population": ({"MSM": "OtherKP"}),
    "marital_status": ({"Single": None}),
    "strategy": ({"NP": "Other", "HP": "Other", "PNS": "Other"}),
}

@dataclass(frozen=True)
class Profile:
    """Which rules a cleaning run applies."""

    name: str
    date_order: str = "ymd"
    birth_after: str = "1920-01-01"
    window_start: str = "2019-01-01"
    months_range: tuple[float, float] = (0.0, 120.0)
    tb_filter: bool = True
    zero_months_if_never_tested: bool = True
    recode_disability: bool = True
    keep_patient_key: bool = False
    has_tested_as: bool = True
    has_self_tested: bool = True
    key_population: tuple = tuple(KEY_POPULATION)
    key_population_default: str | None = KEY_POPULATION_DEFAULT
    key_population_passthrough: bool = False
    marital_status: tuple = tuple(MARITAL_STATUS)
    entry_point: tuple = tuple(ENTRY_POINT)
    strategy: tuple = tuple(STRATEGY)
    tb_screening: tuple = tuple(TB_SCREENING)


COUNTY = Profile(name="county")
NATIONAL = Profile(
    name="national",
    date_order="mdy|ymd",
    tb_filter=False,
    zero_months_if_never_tested=False,
    recode_disability=False,
    keep_patient_key=True,
    has_tested_as=False,
    has_self_tested=False,
    key_population=tuple(KEY_POPULATION_NATIONAL),
    key_population_default=None,
    key_population_passthrough=True,
    marital_status=tuple(MARITAL_STATUS_NATIONAL),
    entry_point=tuple(ENTRY_POINT_NATIONAL),
)

# A new quarter as the national extract delivers it: national rules, with marital status in the model's spelling.
MARITAL_STATUS_QUARTER = [Rule(rule.result.title(), rule.any_of) for rule in MARITAL_STATUS_NATIONAL]
QUARTER = replace(NATIONAL, name="quarter", date_order="mdy", marital_status=tuple(MARITAL_STATUS_QUARTER))

"""Fixed study definitions: diagnosis groups, measured items, target names.

These values define the study's cohort and features and must stay exactly as
listed; they are data, so a caller can pass other rules or items.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PrefixRule:
    """A diagnosis group: codes whose first three characters are in ``codes3``,
    or whose first five characters are in ``codes5``. Codes are compared as
    stored (no trimming, case folding or dot removal)."""

    name: str
    codes3: tuple[str, ...]
    codes5: tuple[str, ...] = ()


# The twelve diagnosis groups (ICD-9 and ICD-10 three-character categories),
# in the column order of the staging table.
DIAGNOSIS_RULES: tuple[PrefixRule, ...] = (
    PrefixRule("diabetes_diagnosed", ("249", "250", "E08", "E09", "E10", "E11", "E12", "E13")),
    PrefixRule("hypertensive_diagnosed", ("401", "402", "403", "404", "405", "I10", "I11", "I12", "I13", "I14", "I15", "I16")),
    PrefixRule("ischematic_diagnosed", ("410", "411", "412", "413", "414", "I20", "I21", "I22", "I23", "I24", "I25")),
    PrefixRule("heart_diagnosed", ("428", "I50")),
    PrefixRule("overweight_diagnosed", ("278", "E65", "E66", "E67", "E68")),
    PrefixRule("anemia_diagnosed", ("280", "281", "282", "283", "284", "285", "D60", "D61", "D62", "D63", "D64")),
    PrefixRule("respiratory_diagnosed", ("466", "490", "491", "492", "493", "494", "495", "496", "J40", "J41", "J42", "J43", "J44", "J45", "J46", "J47")),
    PrefixRule("hypotension_diagnosed", ("458", "I95")),
    PrefixRule("lipoid_diagnosed", ("272", "E78")),
    PrefixRule("atrial_diagnosed", ("I48",), ("427.3",)),
    PrefixRule("purpura_diagnosed", ("287", "D69")),
    PrefixRule("alcohol_diagnosed", ("303", "F10")),
)

TARGETS: tuple[str, ...] = tuple(rule.name for rule in DIAGNOSIS_RULES)

# Event tables counted per first admission, in staging column order.
COUNTED_TABLES: tuple[tuple[str, str], ...] = (
    ("chartevents_count", "chartevents"),
    ("outputevents_count", "outputevents"),
    ("labevents_count", "labevents"),
    ("microbiologyevents_count", "microbiologyevents"),
    ("diagnoses_count", "diagnoses_icd"),
)

# Chart items whose first value of the first admission is a predictor.
FIRST_VALUE_ITEMS: tuple[int, ...] = (226512, 226730)

# Chart items summarised by min / avg / max over the first admission.
CHART_AGG_ITEMS: tuple[int, ...] = (
    227073, 220546, 227457, 227465, 227466, 220045, 223761, 220179, 220180, 223900, 223901, 223791, 220210,
    224054, 224055, 224056, 224057, 224058, 224059, 220739, 220228, 226253, 225624, 223834, 220277,
)

# Lab items summarised by min / avg / max over the first admission.
LAB_AGG_ITEMS: tuple[int, ...] = (
    50818, 50820, 50821, 50960, 51221, 51222, 50970, 50971, 51491, 50983, 50861, 50863, 51248, 51249, 51250,
    50868, 50878, 51006, 51265, 50882, 50885, 50893, 51277, 51279, 50902, 50912, 51301, 50802, 50931, 50804,
    50813,
)

# Readable disease names of the target flags.
TARGET_LABELS: dict[str, str] = {
    "hypotension_diagnosed": "hypotension",
    "anemia_diagnosed": "anemia",
    "purpura_diagnosed": "purpura",
    "respiratory_diagnosed": "respiratory diseases",
    "hypertensive_diagnosed": "hypertension",
    "lipoid_diagnosed": "lipoid disorders",
    "diabetes_diagnosed": "diabetes",
    "overweight_diagnosed": "obesity",
    "alcohol_diagnosed": "alcohol dependence",
    "atrial_diagnosed": "atrial fibrillation",
    "ischematic_diagnosed": "ischematic diseases",
    "heart_diagnosed": "heart failure",
}

# Predictor budgets of the budget experiment, and the label of the full set.
BUDGETS: tuple[int, ...] = (10, 20, 50, 100)
FULL_BUDGET = 172

# The configuration the score analyses leave out (a duplicate of the default).
EXCLUDED_SET = 999

# Offset from set_index to the configuration number used in published tables.
PUBLISHED_ID_OFFSET = 1002

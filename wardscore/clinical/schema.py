"""Columns, categories and defaults of the intensive-care event export, and the feature names."""

from wardscore.functions.names import slugify
from wardscore.operators.columns import split_column_roles
from wardscore.operators.families import RecordFamily

STAY_ID = "patientunitstayid"
OFFSET = "offset_minutes"
LABEL = "hospitaldischargestatus"
ROW_ID = ("row_seq",)
CHART_TYPE = "nursingchartcelltypevalname"
CHART_VALUE = "nursingchartvalue"
MINUTES_PER_DAY = 1440

RECORD_TYPES = {
    STAY_ID: "bigint",
    OFFSET: "double",
    "unitvisitnumber": "double",
    "admissionheight": "double",
    "admissionweight": "double",
    "age": "string",
    "ethnicity": "string",
    "gender": "string",
    "celllabel": "string",
    "cellattributevalue": "string",
    "labname": "string",
    "labresult": "double",
    "labmeasurenamesystem": "string",
    CHART_TYPE: "string",
    CHART_VALUE: "string",
}
EVENT_TYPES = {"row_seq": "bigint", **RECORD_TYPES}
FEED_TYPES = {**EVENT_TYPES, "entered_at": "timestamp"}
OUTCOME_TYPES = {STAY_ID: "bigint", LABEL: "int"}

DEMOGRAPHIC = RecordFamily(
    "demographic",
    ("admissionheight", "admissionweight", "age", "ethnicity", "gender"),
    ("unitvisitnumber",),
)
CAPILLARY = RecordFamily("capillary", ("celllabel", "cellattributevalue"), (OFFSET,))
LAB = RecordFamily("lab", ("labname", "labresult", "labmeasurenamesystem"), (OFFSET,))
NURSING = RecordFamily("nursing", (CHART_TYPE, CHART_VALUE), (OFFSET,))
READING_FAMILIES = (CAPILLARY, LAB, NURSING)
FAMILIES = (DEMOGRAPHIC, *READING_FAMILIES)

# The categories used by the features, spelled as in the export.
ETHNICITIES = (
    "African American",
    "Asian",
    "Caucasian",
    "Hispanic",
    "Native American",
    "Other/Unknown",
)
GENDERS = ("Female", "Male")
CAPILLARY_LABEL = "Capillary Refill"
CAPILLARY_RESULTS = {
    "capillary_lt_2s": "< 2 seconds",
    "capillary_gt_2s": "> 2 seconds",
    "capillary_normal": "normal",
}
CAPILLARY_SITES = ("hands", "feet")
LAB_NAMES = ("glucose", "pH")
GLUCOSE_UNIT = "mg/dL"
CHART_NAMES = (
    "Respiratory Rate",
    "O2 Saturation",
    "Heart Rate",
    "Non-Invasive BP Systolic",
    "Non-Invasive BP Diastolic",
    "Invasive BP Diastolic",
    "Invasive BP Systolic",
    "GCS Total",
    "Non-Invasive BP Mean",
    "Invasive BP Mean",
)
EXPECTED_CATEGORIES = {
    "ethnicity": ETHNICITIES,
    "gender": GENDERS,
    "celllabel": (CAPILLARY_LABEL,),
    "cellattributevalue": (*CAPILLARY_RESULTS.values(), *CAPILLARY_SITES),
    "labname": LAB_NAMES,
    "labmeasurenamesystem": (GLUCOSE_UNIT,),
    CHART_TYPE: CHART_NAMES,
}

# Replacements for missing or sentinel values: height (cm) and weight (kg) by gender, age (years) and GCS score.
BODY_DEFAULTS = {
    "admissionheight": {"Male": 175.0, "Female": 162.0},
    "admissionweight": {"Male": 71.9, "Female": 56.5},
}
DEFAULT_AGE = 40
TOP_CODED_AGES = {"> 89": 90}
GCS_SENTINELS = {"Unable to score due to medication": "0"}

ETHNICITY_FLAGS = {f"ethnicity_{slugify(name)}": name for name in ETHNICITIES}
GENDER_FLAGS = {f"gender_{slugify(name)}": name for name in GENDERS}
LABS = {slugify(name): name for name in LAB_NAMES}
CHARTS = {slugify(name): name for name in CHART_NAMES}
MEASUREMENTS = (*LABS, *CHARTS)
PRESENCE_FLAGS = tuple(f"has_{name}" for name in MEASUREMENTS)
CAPILLARY_FLAGS = (*CAPILLARY_RESULTS, "has_capillary")

# The 54 features in model order. The 21 leading indicators are never scaled; the capillary ones are.
_LEADING_FLAGS = (
    *ETHNICITY_FLAGS,
    *GENDER_FLAGS,
    "glucose_unit_mg_dl",
    *PRESENCE_FLAGS,
)
FEATURE_TYPES = {
    **dict.fromkeys(_LEADING_FLAGS, "int"),
    "admissionheight": "double",
    "admissionweight": "double",
    "age": "int",
    "unitvisitnumber": "double",
    "capillary_offset": "double",
    **dict.fromkeys(CAPILLARY_FLAGS, "int"),
    **{
        f"{name}_{suffix}": "double"
        for name in MEASUREMENTS
        for suffix in ("value", "offset")
    },
}
FEATURE_NAMES = tuple(FEATURE_TYPES)
UNSCALED_FEATURES, SCALED_FEATURES = split_column_roles(
    FEATURE_NAMES, passthrough=_LEADING_FLAGS
)
INDICATORS = (*UNSCALED_FEATURES, *CAPILLARY_FLAGS)

# The features derived from each record family.
FEATURE_BLOCKS = {
    DEMOGRAPHIC: (
        *BODY_DEFAULTS,
        "age",
        "unitvisitnumber",
        *ETHNICITY_FLAGS,
        *GENDER_FLAGS,
    ),
    CAPILLARY: ("capillary_offset", *CAPILLARY_FLAGS),
    LAB: (
        "glucose_value",
        "glucose_offset",
        "ph_value",
        "ph_offset",
        "glucose_unit_mg_dl",
        "has_glucose",
        "has_ph",
    ),
    NURSING: tuple(
        column
        for name in CHARTS
        for column in (f"{name}_value", f"{name}_offset", f"has_{name}")
    ),
}

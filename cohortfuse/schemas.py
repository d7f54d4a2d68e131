"""Study schemas and constants: extract headers, the gene panel, feature names and the three feature groups."""

from dataclasses import dataclass

# Clinical extract columns mapped to their CSV headers. The trailing space in "Histology " is intentional.
CATEGORY_HEADERS = {
    "affiliation": "Patient affiliation",
    "gender": "Gender",
    "ethnicity": "Ethnicity",
    "smoking_status": "Smoking status",
    "pct_gg": "%GG",
    "loc_rul": "Tumor Location (choice=RUL)",
    "loc_rml": "Tumor Location (choice=RML)",
    "loc_rll": "Tumor Location (choice=RLL)",
    "loc_lul": "Tumor Location (choice=LUL)",
    "loc_lll": "Tumor Location (choice=LLL)",
    "loc_lingula": "Tumor Location (choice=L Lingula)",
    "loc_unknown": "Tumor Location (choice=Unknown)",
    "histology": "Histology ",
    "t_stage": "Pathological T stage",
    "n_stage": "Pathological N stage",
    "m_stage": "Pathological M stage",
    "grade": "Histopathological Grade",
    "lymph_invasion": "Lymphovascular invasion",
    "pleural_invasion": "Pleural invasion (elastic, visceral, or parietal)",
    "egfr_status": "EGFR mutation status",
    "kras_status": "KRAS mutation status",
    "alk_status": "ALK translocation status",
    "adjuvant_treatment": "Adjuvant Treatment",
    "chemotherapy": "Chemotherapy",
    "radiation": "Radiation",
    "recurrence": "Recurrence",
    "recurrence_location": "Recurrence Location",
}
NUMERIC_HEADERS = {
    "age_years": "Age at Histological Diagnosis",
    "weight_lbs": "Weight (lbs)",
    "pack_years": "Pack Years",
    "days_to_death": "Time to Death (days)",
    "days_ct_to_surgery": "Days between CT and surgery",
}
DATE_HEADERS = {
    "quit_smoking_year": "Quit Smoking Year",
    "recurrence_date": "Date of Recurrence",
    "last_alive_date": "Date of Last Known Alive",
    "death_date": "Date of Death",
    "ct_date": "CT Date",
    "pet_date": "PET Date",
}
CLINICAL_HEADERS = {
    "case_id": "Case ID",
    **CATEGORY_HEADERS,
    **NUMERIC_HEADERS,
    "survival_status": "Survival Status",
    **DATE_HEADERS,
}

# Column names for the gene panel; matrix files use upper-case gene symbols.
PANEL_GENES = tuple(
    """lrig1 hpgd gdf15 cdh2 postn vcan pdgfra vcam1 cd44 cd48 cd4 lyl1 spi1 cd37 vim lmo2 egr2 bgn
    col4a1 col5a1 col5a2""".split()
)

# Sequenced cases excluded from the study because they have no usable clinical record.
EXCLUDED_CASES = tuple(
    "R01-003 R01-004 R01-006 R01-007 R01-015 R01-016 R01-018 R01-022 R01-023 R01-098 R01-105".split()
)

# Minimum number of stored imaging records before training should start.
EXPECTED_IMAGING_RECORDS = 123


def _expand_prefixes(suffixes_by_prefix: dict[str, str]) -> tuple[str, ...]:
    return tuple(
        f"{prefix}_{suffix}"
        for prefix, suffixes in suffixes_by_prefix.items()
        for suffix in suffixes.split()
    )


# One-hot indicator columns of the clinical feature group, named <category>_<value>.
CLINICAL_INDICATORS = _expand_prefixes(
    {
        "patientaffiliation": "sitealder sitebirch sitecedar",
        "gender": "female male",
        "ethnicity": "groupa groupb groupc groupde other",
        "smokingstatus": "current former never",
        "gg": "0 2560 6090 025 90 notrated",
        **{
            f"tumorlocationchoice{lobe}": "checked unchecked"
            for lobe in ("rul", "rml", "rll", "lul", "lll", "llingula", "unknown")
        },
        "histology": "glandular mixedotherrare squamous",
        "pathologicaltstage": "t1a t1b t2a t2b t3 t4 tx tis",
        "pathologicalnstage": "n0 n1 n2",
        "pathologicalmstage": "m0 m1a m1b",
        "histopathologicalgrade": "g1low g2middle g3high othera otherb",
        "lymphovascularinvasion": "absent notcollected present",
        "pleuralinvasionelasticvisceralorparietal": "no yes",
        "egfrmutationstatus": "altered notcollected unaltered",
        "krasmutationstatus": "altered notcollected unaltered",
        "alktranslocationstatus": "altered notcollected unaltered",
        "adjuvanttreatment": "no yes",
        "chemotherapy": "no yes",
        "radiation": "no yes",
        "recurrence": "no yes",
        "recurrencelocation": "distant local regional",
    }
)

# Clinical columns that are known only after diagnosis and would cause target leakage.
LEAKAGE_COLUMNS = tuple("""timetodeathdays
    recurrence_no recurrence_yes recurrencelocation_distant recurrencelocation_local recurrencelocation_regional
    adjuvanttreatment_no adjuvanttreatment_yes chemotherapy_no chemotherapy_yes radiation_no radiation_yes
    pathologicaltstage_t1a pathologicaltstage_t1b pathologicaltstage_t2a pathologicaltstage_t2b
    pathologicaltstage_t3 pathologicaltstage_t4 pathologicaltstage_tis
    pathologicalnstage_n0 pathologicalnstage_n1 pathologicalnstage_n2
    pathologicalmstage_m0 pathologicalmstage_m1a pathologicalmstage_m1b""".split())

LABEL_COLUMN = "survivalstatus"

# The 107 standard radiomic features by family, in the column order of the imaging feature group.
_FAMILY_FEATURES = {
    "shape": """elongation flatness leastaxislength majoraxislength maximum2ddiametercolumn
        maximum2ddiameterrow maximum2ddiameterslice maximum3ddiameter meshvolume minoraxislength sphericity
        surfacearea surfacevolumeratio voxelvolume""",
    "firstorder": """10percentile 90percentile energy entropy interquartilerange kurtosis maximum
        meanabsolutedeviation mean median minimum range robustmeanabsolutedeviation rootmeansquared skewness
        totalenergy uniformity variance""",
    "glcm": """autocorrelation clusterprominence clustershade clustertendency contrast correlation
        differenceaverage differenceentropy differencevariance id idm idmn idn imc1 imc2 inversevariance
        jointaverage jointenergy jointentropy mcc maximumprobability sumaverage sumentropy sumsquares""",
    "gldm": """dependenceentropy dependencenonuniformity dependencenonuniformitynormalized dependencevariance
        graylevelnonuniformity graylevelvariance highgraylevelemphasis largedependenceemphasis
        largedependencehighgraylevelemphasis largedependencelowgraylevelemphasis lowgraylevelemphasis
        smalldependenceemphasis smalldependencehighgraylevelemphasis smalldependencelowgraylevelemphasis""",
    "glrlm": """graylevelnonuniformity graylevelnonuniformitynormalized graylevelvariance
        highgraylevelrunemphasis longrunemphasis longrunhighgraylevelemphasis longrunlowgraylevelemphasis
        lowgraylevelrunemphasis runentropy runlengthnonuniformity runlengthnonuniformitynormalized
        runpercentage runvariance shortrunemphasis shortrunhighgraylevelemphasis
        shortrunlowgraylevelemphasis""",
    "glszm": """graylevelnonuniformity graylevelnonuniformitynormalized graylevelvariance
        highgraylevelzoneemphasis largeareaemphasis largeareahighgraylevelemphasis
        largearealowgraylevelemphasis lowgraylevelzoneemphasis sizezonenonuniformity
        sizezonenonuniformitynormalized smallareaemphasis smallareahighgraylevelemphasis
        smallarealowgraylevelemphasis zoneentropy zonepercentage zonevariance""",
    "ngtdm": "busyness coarseness complexity contrast strength",
}
RADIOMIC_FAMILIES = {
    family: _expand_prefixes({f"original_{family}": names})
    for family, names in _FAMILY_FEATURES.items()
}
RADIOMIC_FEATURES = tuple(
    name for names in RADIOMIC_FAMILIES.values() for name in names
)
PROVENANCE_COLUMNS = ("imagename", "maskname")

# Voxel grid axes (row, column, slice) and the voxel spacing along each, in millimetres.
AXES = ("x", "y", "z")
SPACING = ("sx", "sy", "sz")

# Metadata columns present on every stored record. The three timestamps determine version order.
VERSION_COLUMNS = ("eventtime", "write_time", "api_invocation_time")
METADATA_COLUMNS = (*VERSION_COLUMNS, "is_deleted")

# Groups written by this library also track each record's lineage, such as its source matrix file and column.
ORIGIN_COLUMNS = ("origin", "origin_no")


@dataclass(frozen=True)
class GroupSchema:
    """Schema of a feature group: its record id column and its value columns with their Spark types."""

    record_id: str
    values: dict[str, str]

    @property
    def columns(self) -> dict[str, str]:
        """All columns of the stored group, with their types."""
        metadata_types = dict(
            zip(METADATA_COLUMNS, ("double", "timestamp", "timestamp", "boolean"))
        )
        return {self.record_id: "string", **self.values, **metadata_types}


GROUP_SCHEMAS = {
    "genomic": GroupSchema("case_id", dict.fromkeys(PANEL_GENES, "double")),
    "clinical": GroupSchema(
        "case_id",
        {
            **dict.fromkeys(CLINICAL_INDICATORS, "bigint"),
            "ageathistologicaldiagnosis": "bigint",
            "weightlbs": "string",
            "packyears": "string",
            "timetodeathdays": "double",
            "daysbetweenctandsurgery": "bigint",
            LABEL_COLUMN: "string",
        },
    ),
    "imaging": GroupSchema(
        "subject",
        {
            "diagnostics_configuration_settings": "string",
            "diagnostics_voxel_count": "double",
            "diagnostics_bbox": "string",
            **dict.fromkeys(RADIOMIC_FEATURES, "double"),
            **dict.fromkeys(PROVENANCE_COLUMNS, "string"),
        },
    ),
}
MODALITIES = tuple(GROUP_SCHEMAS)

# Column types of the tables that can be read as streams.
STREAM_COLUMNS = {
    "put_records": {
        "put_id": "bigint",
        "feature_group": "string",
        "sent_at": "timestamp",
        "entries": "array<struct<feature_name: string, value_as_string: string>>",
    },
    "scan_files": {
        **dict.fromkeys(("file_path", "subject"), "string"),
        "size_bytes": "bigint",
        "arrived_at": "timestamp",
        **dict.fromkeys(("study_uid", "modality", "sop_uid"), "string"),
        **dict.fromkeys(("pos_x", "pos_y", "pos_z", "px_row", "px_col"), "double"),
        **dict.fromkeys(("n_rows", "n_cols"), "int"),
        "pixels": "array<array<int>>",
        "ref_uids": "array<string>",
    },
    "endpoint_replies": {
        "request_id": "bigint",
        "model_name": "string",
        "replied_at": "timestamp",
        "cases": "array<struct<case_id: string, truth: int>>",
        "reply_text": "string",
    },
    **{f"{group}_store": schema.columns for group, schema in GROUP_SCHEMAS.items()},
}

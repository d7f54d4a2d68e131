"""Generate small study tables consisting mostly of edge cases. All ids, texts and values are synthetic test data."""

import math
import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortfuse.schemas import (
    CATEGORY_HEADERS,
    CLINICAL_HEADERS,
    GROUP_SCHEMAS,
    PANEL_GENES,
)

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TIME = pa.timestamp("us", "UTC")
IMAGE_COLUMNS = {"n_rows": INT, "n_cols": INT, "pixels": pa.list_(pa.list_(INT))}

NUMERIC_STRINGS = [
    "7",
    " 12 ",
    "-3",
    "+4",
    "0",
    "2.",
    ".5",
    "1e2",
    "-1.5E-3",
    "9223372036854775808",
]
NON_NUMERIC_STRINGS = [
    "1,5",
    "5 lbs",
    "1d",
    "0x10",
    "Infinity",
    "1e999",
    "\t3",
    "4\n",
    ".",
    "-",
    " ",
    "٣",
    "na",
    " NA",
]
MISSING_VALUES = [None, "", "NA", "nan", "#N/A N/A", "None", "-1.#IND"]
CATEGORIES = [
    *("Male", "male", "Ma le", "Yes", "no", "Checked", ">0 - 25%", "T1a", "- -"),
    *(
        "café",
        "café",
        "\U0001f600",
        "￮",
        'a "quoted", one',
        "it's",
        "back\\slash",
        "tick`dot.",
        "${x}",
    ),
    *(
        "two\nlines",
        "tab\tbed",
        "L" * 70,
        "L" * 71,
        "\U0001f600" * 56,
        "\U0001f600" * 57,
    ),
]
IDS = [f"R01-{number:03d}" for number in range(1, 31)] + [
    "r01-001",
    "R01-001 ",
    "AMC-001",
    "xAMCx",
    "O'Neil",
    "NA",
    "",
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf]
START_TIME = datetime(2024, 1, 31, 23, 59, 30, tzinfo=UTC)


class _EdgeCaseTableBuilder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def rarely(self, default, *edge_cases, chance: float = 0.1):
        return self.pick(*edge_cases) if self.random.random() < chance else default

    def moment(self) -> datetime:
        return START_TIME + timedelta(
            days=self.pick(0, 0, 1, 40), seconds=self.pick(0, 14.999999, 15, 30, 1000)
        )

    def clinical_cases(self):
        rows = []
        for row_id in range(80):
            row = {
                name: self.pick(
                    *NUMERIC_STRINGS,
                    *NON_NUMERIC_STRINGS,
                    *MISSING_VALUES,
                    "Not Collected",
                )
                for name in CLINICAL_HEADERS
            }
            row |= {
                name: self.pick("Yes", "no", "Checked", *MISSING_VALUES[:3])
                for name in CATEGORY_HEADERS
            }
            row |= {
                name: self.pick(*CATEGORIES, *MISSING_VALUES)
                for name in ("gender", "pct_gg", "histology", "t_stage")
            }
            row["case_id"] = self.pick(*IDS, None)
            row["survival_status"] = self.rarely(
                self.pick("Dead", "Alive"), "dead", "1", *MISSING_VALUES, chance=0.3
            )
            rows.append({"row_id": row_id - 5} | row)
        return {"row_id": LONG} | dict.fromkeys(CLINICAL_HEADERS, TEXT), [
            *rows,
            {"row_id": 99, "case_id": "R01-099"},
        ]

    def expression_lines(self):
        rows = []
        for file_no in range(9):
            n_samples = (12, 0, 1, 20)[file_no % 4]
            genes = [gene.upper() for gene in PANEL_GENES] + [
                "OTHER",
                "OTHER",
                "vim",
                "",
            ]
            genes = {2: genes[2:], 5: [*genes, "VIM", "CD4"]}.get(file_no, genes)
            self.random.shuffle(genes)
            lines = [
                "\t".join(
                    [self.pick("", "x"), *(self.pick(*IDS) for _ in range(n_samples))]
                ),
                "",
            ]
            for gene in genes:
                cells = [
                    self.pick(
                        *NUMERIC_STRINGS * 3, *NON_NUMERIC_STRINGS, *MISSING_VALUES[1:]
                    )
                    for _ in range(self.rarely(n_samples, 0, 30))
                ]
                lines.append("\t".join([gene, *cells]))
            numbered_lines = list(enumerate(lines))[
                1 if file_no == 4 else 0 : 1 if file_no == 6 else None
            ]
            rows += [
                {"matrix_file": f"m{file_no}", "line_no": 2 * i, "line_text": text}
                for i, text in numbered_lines
            ]
        return {"matrix_file": TEXT, "line_no": LONG, "line_text": TEXT}, rows

    def store(self, group: str):
        schema = GROUP_SCHEMAS[group]
        rows_by_key = {}
        for record_id in [*IDS * 2, *["R01-002"] * 12]:
            value_generators = {
                "double": lambda: self.rarely(
                    self.random.gauss(0, 50),
                    0.1 + 0.2,
                    5e-324,
                    -0.0,
                    *EDGE_CASE_DOUBLES,
                ),
                "bigint": lambda: self.rarely(self.pick(0, 1), None),
                "string": lambda: self.pick(
                    *NUMERIC_STRINGS[:-1], *NON_NUMERIC_STRINGS, *MISSING_VALUES
                ),
            }
            row = {
                name: value_generators[dtype]() for name, dtype in schema.values.items()
            }
            row |= {
                "vim": 0.1,
                "survivalstatus": self.rarely(
                    self.pick("0", "1"), "1.0", " 1", *MISSING_VALUES, chance=0.2
                ),
            }
            timestamps = {
                "eventtime": self.moment().timestamp(),
                "write_time": self.moment(),
            }
            timestamps["api_invocation_time"] = self.moment()
            if self.random.random() < 0.7:
                row |= {
                    schema.record_id: record_id,
                    "is_deleted": self.rarely(False, True),
                }
                rows_by_key[record_id, *timestamps.values()] = row | timestamps
        arrow_types = {"double": DOUBLE, "bigint": LONG, "string": TEXT}
        columns = {schema.record_id: TEXT} | {
            name: arrow_types[dtype] for name, dtype in schema.values.items()
        }
        columns |= {
            "eventtime": DOUBLE,
            "write_time": TIME,
            "api_invocation_time": TIME,
            "is_deleted": pa.bool_(),
        }
        return columns, [*rows_by_key.values(), *list(rows_by_key.values())[::5]]

    def put_records(self):
        rows = []
        for put_id in range(150):
            group = self.pick(*GROUP_SCHEMAS)
            schema = GROUP_SCHEMAS[group]
            feature_names = self.random.sample(list(schema.values), 4) + [
                *schema.values
            ][-1:] * (put_id % 2)
            edge_case_values = (
                *NUMERIC_STRINGS,
                *NON_NUMERIC_STRINGS,
                *MISSING_VALUES * 3,
            )
            entries = [
                (name.upper(), self.rarely("1", *edge_case_values, chance=0.2))
                for name in feature_names
            ]
            entries.append(
                (
                    schema.record_id.title(),
                    self.pick(*IDS[:8], *IDS[-4:], "NEW-1", None),
                )
            )
            entries.append(
                (
                    "EventTime",
                    self.rarely(
                        repr(self.moment().timestamp()), "-1", "4e9", "0", "soon", None
                    ),
                )
            )
            entries += self.rarely(
                [],
                [None],
                [(None, "1")],
                [(" vim", "1")],
                [("is_deleted", "1")],
                entries[:1],
            )
            self.random.shuffle(entries)
            request = {
                "put_id": put_id,
                "feature_group": self.rarely(group, "Genomic", "", chance=0.05),
            }
            rows.append(
                request
                | {
                    "sent_at": self.moment(),
                    "entries": self.rarely(entries, None, [], entries[:3]),
                }
            )
        entry_type = pa.struct({"feature_name": TEXT, "value_as_string": TEXT})
        return {
            "put_id": LONG,
            "feature_group": TEXT,
            "sent_at": TIME,
            "entries": pa.list_(entry_type),
        }, rows + rows[::4]

    def endpoint_replies(self):
        rows = []
        for request_id in range(70):
            model = self.pick("one", "One", "never", "survivors", "broken")
            true_labels = (
                (0,) if model == "survivors" else (0, 0, 1, 1, None, -1, 2**31 - 1)
            )
            n_cases = self.pick(0, 1, 4, 9)
            cases = [
                self.rarely((self.pick(*IDS, None), self.pick(*true_labels)), None)
                for _ in range(n_cases)
            ]
            scores = (
                ("0", "0.5", "-0")
                if model == "never"
                else ("0", " .5", "0.5000001 ", "1", "9e-1", "0.2")
            )
            score_fields = [
                self.rarely(
                    self.pick(*scores), "nan", "1.1", "-.1", "\t1", "", chance=0.03
                )
                for _ in cases
            ]
            text = self.pick(",", "\n", "\r\n", ", ,").join(score_fields) + self.pick(
                "", "\n"
            )
            reply = {
                "request_id": request_id,
                "model_name": model,
                "replied_at": self.moment(),
            }
            reply["reply_text"] = (
                "made-up error" if model == "broken" else self.rarely(text, None)
            )
            rows.append(reply | {"cases": self.rarely(cases, None)})
        columns = {"request_id": LONG, "model_name": TEXT, "replied_at": TIME}
        columns |= {
            "cases": pa.list_(pa.struct({"case_id": TEXT, "truth": INT})),
            "reply_text": TEXT,
        }
        return columns, rows + rows[::3]

    def picture(self, *pixel_values: int, n_rows: int = 3) -> dict:
        pixels = [[self.pick(*pixel_values) for _ in range(4)] for _ in range(n_rows)]
        return {"n_rows": n_rows, "n_cols": 4, "pixels": pixels}

    def study(
        self, subject: str, study_uid: str, fault: str
    ) -> tuple[list[dict], list[dict]]:
        """Build file and frame rows for twelve CT slices and a segmentation, injecting the given ``fault``."""
        header = {
            "subject": subject,
            "study_uid": study_uid,
            "px_row": 0.7,
            "px_col": 0.9,
        }
        slices = [
            header
            | {
                "file_path": f"{subject}/{study_uid}/ct/{i}.dcm",
                "modality": "CT",
                "sop_uid": f"u{i}",
            }
            | {"pos_z": 2.5 * (i - 3)}
            | self.picture(-26, -1, 0, 24, 25, 1000)
            for i in range(12)
        ]
        uids = self.random.sample([row["sop_uid"] for row in slices], 12)
        seg = header | {
            "file_path": f"{subject}/{study_uid}/seg.dcm",
            "modality": "SEG",
            "ref_uids": uids,
        }
        labels = {"empty": (0,), "late_mask": (0,), "other_labels": (0, -1, 255)}.get(
            fault, (0, 1, 1, 2)
        )
        frames = [
            {
                "file_path": seg["file_path"],
                "frame_no": 50_000 * (i - 2),
                "ref_uid": f"u{i}",
                "pos_z": 2.5 * (i - 3),
            }
            | self.picture(*labels)
            for i in range(12)
        ]
        invalid_fields = self.pick(
            {"pixels": None},
            {"pixels": [[0] * 4, None, [0] * 4]},
            {"n_rows": None},
            {"n_cols": 3},
        )
        files = [*slices, seg]
        match fault:
            case "no_ct" | "no_seg":
                for row in slices if fault == "no_ct" else [seg]:
                    row["modality"] = None
            case "no_refs" | "null_refs" | "one_match" | "nine_matches" | "late_mask":
                incomplete_refs = {
                    "no_refs": [],
                    "null_refs": None,
                    "one_match": ["u1", None, "lost"],
                }
                seg["ref_uids"] = incomplete_refs.get(fault, uids[:9])
                if fault == "late_mask":
                    seg["ref_uids"] = [uid for uid in uids if uid != "u5"]
                    frames[11] |= self.picture(1)
            case "repeated_refs":
                seg["ref_uids"] = [*uids, "u0", None, "u7"]
            case "no_frames" | "ten_frames":
                frames = frames[: 10 if fault == "ten_frames" else 0]
            case "broken_frame" | "broken_slice":
                (frames if fault == "broken_frame" else slices)[5] |= invalid_fields
            case "null_pixel":
                slices[11]["pixels"][2][3] = None
            case "mixed_frames" | "mixed_slices":
                (frames if fault == "mixed_frames" else slices)[5] |= self.picture(
                    1, n_rows=2
                )
            case "resolution":
                frames = [frame | self.picture(1, n_rows=2) for frame in frames]
            case "no_spacing" | "late_no_spacing":
                slices[0 if fault == "no_spacing" else 1]["px_col"] = self.pick(
                    *EDGE_CASE_DOUBLES
                )
            case "resent":
                for i in (2, 6):
                    files.append(
                        slices[i]
                        | {"file_path": f"{subject}/{study_uid}/z{i}.dcm"}
                        | self.picture(7)
                    )
                files[-1]["pos_z"] = self.pick(*EDGE_CASE_DOUBLES)
            case "equal_heights":
                slices[4]["pos_z"] = frames[3]["pos_z"] = -0.0
            case "odd_frames":
                frames = [frame | {"frame_no": -frame["frame_no"]} for frame in frames]
                frames[0] |= {"ref_uid": None, "pos_z": math.nan}
                frames[1] |= {"ref_uid": "u2", "pos_z": frames[2]["pos_z"]}
                frames.append(
                    frames[4] | {"frame_no": 2**40, "ref_uid": "lost", "pos_z": None}
                )
            case "two_segs":
                files.append(
                    seg | {"file_path": seg["file_path"] + ".dcm", "ref_uids": None}
                )
        return files, frames

    def scans(self):
        faults = """none no_ct no_seg no_refs null_refs one_match nine_matches late_mask repeated_refs no_frames
            ten_frames broken_frame broken_slice null_pixel mixed_frames mixed_slices resolution no_spacing
            late_no_spacing resent equal_heights odd_frames two_segs empty other_labels""".split()
        studies = [(fault, "1.2", fault) for fault in faults]
        studies += [
            ("many", f"1.{number}", self.pick(*faults)) for number in range(5, 15)
        ]
        studies += [("empty_first", "1.10", "empty"), ("empty_first", "1.9", "none")]
        files, frames = (
            sum(parts, []) for parts in zip(*(self.study(*study) for study in studies))
        )
        files += [
            {"subject": "strays", "file_path": path}
            for path in ("a.dcm", "/b.dcm", "strays/c.dcm", "d.json")
        ]
        files += [
            files[0] | {"file_path": "none/x.DCM"},
            files[0] | {"file_path": "none/y.dcm", "sop_uid": None},
        ]
        files = [
            row | {"size_bytes": self.pick(0, 10, 2**33), "arrived_at": self.moment()}
            for row in files
        ]
        requested_subjects = [*faults[:-3], *faults[-2:], "many", "many", "gone"]
        roster = [
            {"subject": subject, "requested_at": START_TIME}
            for subject in requested_subjects
        ]
        file_columns = {
            "file_path": TEXT,
            "subject": TEXT,
            "size_bytes": LONG,
            "arrived_at": TIME,
        }
        file_columns |= dict.fromkeys(("study_uid", "modality", "sop_uid"), TEXT)
        file_columns |= dict.fromkeys(
            ("pos_x", "pos_y", "pos_z", "px_row", "px_col"), DOUBLE
        )
        return {
            "scan_files": (
                file_columns | IMAGE_COLUMNS | {"ref_uids": pa.list_(TEXT)},
                files,
            ),
            "seg_frames": (
                {"file_path": TEXT, "frame_no": LONG, "ref_uid": TEXT, "pos_z": DOUBLE}
                | IMAGE_COLUMNS,
                frames,
            ),
            "imaging_roster": ({"subject": TEXT, "requested_at": TIME}, roster),
        }

    def volumes(self):
        def make_grid(*dimensions: int) -> list[tuple[int, ...]]:
            return list(product(*map(range, dimensions)))

        def generate_voxels(coords, *labels: int) -> list[tuple]:
            return [
                (coord, self.random.randint(-40, 60), self.pick(*labels))
                for coord in coords
            ]

        def is_on_serpentine_path(x: int, y: int, _: int) -> bool:
            return x % 2 == 0 or y == (8 if x % 4 == 1 else 0)

        voxels_by_subject = {
            "noise": generate_voxels(make_grid(7, 6, 8), 0, 1, 1, 2),
            "sparse": generate_voxels(self.random.sample(make_grid(9, 9, 9), 90), 1),
            "no region": generate_voxels(make_grid(2, 2, 2), 0, 255, -3),
            "blank": generate_voxels(make_grid(2, 2, 2), 0),
            "one/../voxel": generate_voxels(make_grid(1, 1, 1), 1),
            "two": [((0, 0, 0), 3, 1), ((1, 1, 1), 90, 1)],
            "apart": [
                ((0, 0, 0), -500, 1),
                ((5, 9, 1), 0, 1),
                ((5, 8, 1), 30, 1),
                ((9, 0, 3), 900, 1),
            ],
            "line": generate_voxels(make_grid(1, 1, 70), 1),
            "diagonal": [((step, -step, step), 10, 1) for step in range(12)],
            "flat": generate_voxels(make_grid(6, 7, 1), 1),
            "constant": [(coord, -1, 1) for coord in make_grid(5, 5, 5)],
            "hollow": [
                (coord, 25, int(0 in coord or 4 in coord))
                for coord in make_grid(5, 5, 5)
            ],
            "chequered": [
                (coord, 25 * (sum(coord) % 2), 1) for coord in make_grid(4, 4, 4)
            ],
            "chequered mask": [
                (coord, 0, sum(coord) % 2) for coord in make_grid(4, 4, 4)
            ],
            "snake": [
                (coord, 100 * is_on_serpentine_path(*coord), 1)
                for coord in make_grid(13, 9, 1)
            ],
            "extreme": [
                (coord, self.pick(-(2**31), 0, 2**31 - 1), 1)
                for coord in make_grid(3, 3, 2)
            ],
            "no spacing": generate_voxels(make_grid(3, 3, 3), 1),
            "zero spacing": generate_voxels(make_grid(3, 3, 3), 1),
        }
        voxel_rows = []
        for subject, subject_voxels in voxels_by_subject.items():
            origin = [self.pick(-3, 0, 61, 509, 10**6 - 2) for _ in range(3)]
            voxel_rows += [
                {"subject": subject, "intensity": intensity, "mask_label": label}
                | {
                    axis: start + offset
                    for axis, start, offset in zip("xyz", origin, coord)
                }
                for coord, intensity, label in subject_voxels
            ]
        volume_rows = [
            {"subject": subject, "sx": self.pick(0.6, 1.0), "sy": 0.8}
            | {"sz": 0.0 if subject == "zero spacing" else self.pick(0.5, 3.0)}
            | {"image_name": f"{subject} image", "mask_name": f"{subject} mask"}
            for subject in [*voxels_by_subject, "no voxels"]
            if subject != "no spacing"
        ]
        return {
            "ct_voxels": (
                {
                    "subject": TEXT,
                    **dict.fromkeys("xyz", LONG),
                    "intensity": INT,
                    "mask_label": INT,
                },
                voxel_rows,
            ),
            "ct_volumes": (
                {
                    "subject": TEXT,
                    **dict.fromkeys(("sx", "sy", "sz"), DOUBLE),
                    "image_name": TEXT,
                    "mask_name": TEXT,
                },
                volume_rows,
            ),
        }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    builder = _EdgeCaseTableBuilder(seed)
    tables = {
        "clinical_cases": builder.clinical_cases(),
        "expression_lines": builder.expression_lines(),
        **{f"{group}_store": builder.store(group) for group in GROUP_SCHEMAS},
        "put_records": builder.put_records(),
        "endpoint_replies": builder.endpoint_replies(),
        **builder.scans(),
        **builder.volumes(),
    }
    for name, (columns, rows) in tables.items():
        builder.random.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)

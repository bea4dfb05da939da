"""Small synthetic input tables covering the edge cases the jobs must handle.

All data is synthetic, including the corrupt files and malformed text.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from answermill.plans.common_sql import column_types
from answermill.sources.tables import QUESTIONNAIRE_ITEMS, SCHEMAS
from tests.support.transport_files import Variable, text, write_file

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
RANGES = {
    "demographics": "ridagemn indratio wtexam sdstrat sdpsu",
    "urine_lab": "seqn urxums urxucr urxvol urxsod urxmetal",
    "diabetes_answers": "didage didcheck",
    "food_records": "drxline drxgrms drxkcal drxprot drxsugr drxsodi",
}
EDGE_CASE_CODES = [0.0, -0.0, 2.5, 0.0001, 1e-7, 12345678.0, 3e10, 1e22, -118.625, None]
REMARKS = [
    None,
    "",
    " ",
    "NA",
    "fine",
    "FINE ",
    " fine",
    "a\tb",
    'say "hi"',
    '"',
    "back\\slash\\",
    "a\rb",
    "a\nb",
    "a\r\nb",
    "\r\n",
    "\r\r\n\n",
    "#note",
    "żółć 水 🍵",
    "x" * 300,
    "🍵" * 300,
    "zed",
    "Abe",
]
FOOD_CODES = [11111000] * 30 + list(range(20000000, 20000070)) + [None]


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write each input table to Parquet and return the folder path.

    Rows are dicts or tuples; missing trailing values are null. Omitted tables are written empty.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        types = column_types(name)
        rows = [
            row if isinstance(row, dict) else dict(zip(types, row))
            for row in tables.get(name, [])
        ]
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in types.items()]
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def edge_case_tables() -> dict[str, list]:
    return {
        **_respondent_tables(random.Random(7)),
        **_sleep_tables(),
        "source_files": _source_files(),
        "exclusions": [
            ("BIG", "Too big"),
            ("BIG", "Too big"),
            ("G_[0-9]", "Under review"),
            ("^eyes", None),
            ("ears", "Withdrawn"),
            (None, "Left blank"),
            ("", "Empty"),
            ("([", "Garbled"),
            ("LISTED ", "Listed only"),
        ],
        "text_files": [
            (file_id, *file) for file_id, file in enumerate(_text_files(), 1)
        ],
        "codebook": _codebook(),
        "table_docs": [
            ('"demo" ', 'The "people"', 1999, 2000, "Interview"),
            ("DEMO", "The people", 1999, 2000, "Interview"),
            ("DEMO", "People", 2001, None),
            ("HOLLOW", None, None, 2004),
            ("CLASH", '""'),
            ("PARTS", "Parts"),
            (None, "Nameless", 1990),
            ("OTHER", "Other", 2003, 2004),
            ("MEDS", "Medicines", 2003, 2004),
        ],
        "variable_docs": [
            ("SEQN", "DEMO", "Key", "The key"),
            ('"riagendr"', "demo ", None, "Your gender?", "Open"),
            ("RIAGENDR", "DEMO", "Gender", "Your gender?"),
            ("RIAGENDR", "DEMO", "Gender", None),
            ("RIAGENDR", "OTHER", "Gender", "YOUR GENDER? "),
            ("DRXMC", "OTHER", 'Kid"ney', "Up at\nnight?"),
            ("POOLID", "OTHER", None, "SUGAR LEVEL at night"),
            (None, "DEMO", "kidney"),
            ("X", None, "kidney"),
            ("PSXTOT", "PSA", "Kidney test", '""'),
            ("NOTE", "UNKNOWN", "?", None),
        ],
        "ontology_links": _ontology_links(),
        "variable_mappings": [
            (variable, table, None, None, None, term, None, score)
            for variable, table, term, score in [
                ("RIAGENDR", "DEMO", "T:09", "0.80"),
                ("riagendr ", "demo", "T:03", "0.8"),
                ("RIAGENDR", "DEMO", "T:01", "NA"),
                ("A", "T", "C:2", "0,9"),
                ("A", "T", "C:1", None),
                ("B", "T", "T:19", "1"),
                ("B", "T", "T:19", "1"),
                ("B", "T", "T:02", "1."),
                ("C", "T", "GONE:1", "0.5\n"),
                (None, "T", "T:02", "1"),
                ("D", "T", None, "1"),
                ("urxvol ", "Urine_Lab", "T:19", None),
                ("URXVOL", "URINE_LAB", "C:1", "1"),
                ("SEQN", "URINE_LAB", "T:02", "1"),
                ("DRXNOTE", "FOOD_RECORDS", "T:02", "1"),
                ("DMDMAR", "DEMOGRAPHICS", "T:13", "1"),
                ("DMDEDU", "DEMOGRAPHICS", "T:00", "1"),
            ]
        ],
    }


def _respondent_tables(rng: random.Random) -> dict[str, list]:
    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def respondent_ids(n_respondents):
        return [*range(1, n_respondents), 3, 3, 4, 5, 9001, None, None]

    def make_demographics_row(seqn):
        return (
            seqn,
            maybe_null(rng.choice([1, 2])),
            maybe_null(rng.randrange(1000)),
            maybe_null(rng.choice([1, 2, 3, 10, 2.5])),
            rng.choice([1, 2, 5, 7, 8, None]),
            rng.choice([0, 2, 3, 5, 6, 88]),
            rng.choice([0.5, 4.995, 5, 7, -1, None]),
            rng.choice(["N", "n ", " N", "v", "z", "7", ".", "", None]),
            rng.choice(EDGE_CASE_CODES),
            rng.choice([0, -5, None] + [rng.uniform(500, 9000)] * 12),
            maybe_null(rng.choice([1, 2, 3, 4])),
            maybe_null(rng.choice([1, 2, 3])),
            maybe_null(rng.choice(["1999-2000", "2001-2002"])),
        )

    def make_urine_lab_row(seqn):
        return (
            seqn,
            maybe_null(round(rng.lognormvariate(2, 1), 1)),
            rng.choice([0, 1, 7, None]),
            maybe_null(rng.choice([0] + [rng.randrange(20, 300)] * 20)),
            rng.choice([10, 99, 120, 150, 9999]),
            77,
            None,
            rng.choice([1, 2, None]),
        )

    def make_diabetes_row(seqn):
        items = [rng.choice([1, 1, 2, 2, 7, None]) for _ in QUESTIONNAIRE_ITEMS[:-3]]
        diagnosis = rng.choice([1, 1, 2, 2, 2, 2, 3, None])
        return (
            seqn,
            diagnosis,
            rng.choice([40, 777, None]),
            None,
            *items,
            1,
            None,
            rng.choice(EDGE_CASE_CODES),
        )

    def make_food_row(seqn):
        return (
            seqn,
            maybe_null(rng.choice([1, 2])),
            rng.choice([1, 2, 13]),
            rng.choice(FOOD_CODES),
            rng.choice([0, 7, 2**53 + 1, None]),
            rng.choice([1, 2, 3, None]),
            rng.choice([1, 4, None]),
            rng.choice([99999, 12.5, 0.1 + 0.2, 1e-9, None]),
            rng.choice([0, 50, 50, 120, None]),
            rng.random(),
            None,
            -0.0,
            rng.choice(REMARKS),
        )

    tables = {
        "demographics": [make_demographics_row(seqn) for seqn in respondent_ids(200)],
        "urine_lab": [make_urine_lab_row(seqn) for seqn in respondent_ids(190)],
        "diabetes_answers": [make_diabetes_row(seqn) for seqn in respondent_ids(210)],
        "food_records": [
            make_food_row(seqn) for seqn in respondent_ids(40) * 6 + [7] * 60 + [8888]
        ],
    }
    tables["demographics"] += [(6, 1, 300, 1, 1, 1, 1, "N", 1, 800, 99, 1, "2003-2004")]
    tables["urine_lab"] += [(777, None, None, None, None, None, 3.5)]
    return {name: rows + rows[:3] + [(3,), (None,)] for name, rows in tables.items()}


def _sleep_tables() -> dict[str, list]:
    labels_by_code = {
        ("SLQREST", "1"): ["rested", "Rested ", "Fresh"],
        ("SLQREST", "2"): ["Weary", None, "tired"],
        ("slqplace ", "1"): ["Home", None, None],
        ("SLQPLACE", "h"): [None, "Hotel " * 60, None],
        ("SLQNAP", "1"): [None, None, "Napped"],
        ("SLDHOURS", "77"): ["Refused"] * 3,
        (None, "1"): ["Nameless"] * 3,
        **{("SLDREMED", str(n)): [f"Tea {n}", f"tea {n}", None] for n in range(60)},
    }
    codebook = [
        (variable, table, code, label)
        for (variable, code), labels in labels_by_code.items()
        for table, label in zip(["SLEEP_I", "sleep_j ", "Sleep_K"], labels)
    ]
    codebook += [
        ("SLQREST", "SLEEP_K", "1", "Fresh"),
        ("SLQREST", "SLEEP_I", "2", "drowsy"),
    ] * 3
    base = {
        "seqn": 1,
        "slqrest": 1,
        "slqnap": 1,
        "sldhours": 77,
        "sldremed": 55,
        "sldwake": 2.5,
    }
    places = ["1", "H ", "", "x" * 300]
    return {
        "sleep_i": [
            base | {"slqplace": 1},
            base | {"slqplace": 1},
            {"slqrest": 2.5},
            {},
        ],
        "sleep_j": [base | {"slqplace": place, "slqshift": place} for place in places],
        "sleep_k": [base | {"slqrest": 2, "slqplace": "h", "sldremed": 99}],
        "sleep_codebook": [*codebook, ("SLQREST", "SLEEP_H", "2", "Weary")],
    }


def _codebook() -> list[tuple]:
    rows = [
        (c, table, "0 to 100", "Range of Values")
        for table, names in RANGES.items()
        for c in names.split()
    ]
    rows += [
        (item, "Diabetes_Answers", "1", "Yes", 70)
        for item in ("DIQ010", *QUESTIONNAIRE_ITEMS[:50])
    ]
    rows += [
        ("DRXFDCD", "FOOD_RECORDS", str(code), f"Food {code % 40} " * 6, 3)
        for code in FOOD_CODES[29:90]
    ]
    value_labels = {
        ("demographics ", "RIAGENDR"): [
            ("1", "Man"),
            ("2", "woman"),
            ("2 ", "Woman"),
            (".", "No answer"),
        ],
        ("DEMOGRAPHICS", "ridreth1 "): [
            ("1", "Coast"),
            ("2", "Inland"),
            ("3", "Inland"),
            ("2.5", "Both"),
        ],
        ("DEMOGRAPHICS", "DMDEDU"): [
            ("5", "academy"),
            ("5", "Degree"),
            ("08", "Padded"),
            ("1", ""),
            (None, "?"),
        ],
        ("DEMOGRAPHICS", "DMDMAR"): [
            ("0", None),
            ("2", None),
            ("2", "Single"),
            ("5", None),
            ("5", "1st"),
            ("88.0", "Decimal"),
            ("3", "ż" * 256 + "b"),
            ("3", "Ż" * 256 + "c"),
            ("6", 'it\'s ${a} \\ "q" %s {x}'),
        ],
        ("DEMOGRAPHICS", "DMDLANG"): [
            ("n", "North"),
            ("V", None),
            ("V", "Abbey"),
            ("Z", "Zone"),
            ("Z", None),
        ],
        ("DEMOGRAPHICS", "DMDGONE"): [("1", "Yes")],
        ("DEMOGRAPHICS", "INDRATIO"): [
            ("5", "Five or above"),
            ("-1", None),
            ("7.0", "Not seven"),
        ],
        ("DEMOGRAPHICS", None): [("1", "Nameless")],
        ("URINE_LAB", "URDFLAG"): [
            ("0", "Measured"),
            ("1", "Low"),
            ("1", "low"),
            ("7", None),
        ],
        ("URINE_LAB", "URXVOL"): [
            ("90 to 120.0 ", "range of values "),
            ("above 140", "Range of Values"),
            ("9999", "Spilled"),
            ("150", "Range of Values"),
            ("160 to -3", "Range of Values"),
        ],
        ("DIABETES_ANSWERS", "DIDAGE"): [("777", "Declined")],
        ("DIABETES_ANSWERS", "DQ108"): [
            ("0", "Zero"),
            ("0.0001", "Tiny"),
            ("30000000000", "Huge"),
            ("1E22", "No"),
        ],
        ("FOOD_RECORDS", "DRXMC"): [("9007199254740993", "Exact"), ("07", "Padded")],
        ("FOOD_RECORDS", "DRXMEAL"): [("1", "Breakfast"), ("2", "Lunch")],
        ("FOOD_RECORDS", "DRXSRC"): [("4", "Shop")],
        ("FOOD_RECORDS", "DRXNOTE"): [("fine", "No remark"), ("", "Blank")],
        ("DEMO", "RIAGENDR"): [("1", "Man"), ("2", "Lady")],
        ("OTHER", "RIAGENDR"): [("1", "Male"), ("2", "WOMAN ")],
        ("DEMO", "RIDAGEMN"): [("0 to 999", "Range of Values")],
        ("DEMO", "ABSENT"): [("1", "Yes")],
        ("LISTED", "ABSENT"): [("1", "Yes")],
        ("KEYLESS", "ANSWER"): [("1", "Yes")],
        ("KEYLESS", "ABSENT"): [("1", "Yes")],
        ("MEDS", "DOSE"): [("0 to 9", "Range of Values")],
        ("MEDS", "POOLID"): [("4", "Pool four")],
        ("OTHER", "POOLID"): [("1 to 9", "Range of Values")],
        ("EYES", "SIGHT"): [("0 to 9", "Range of Values")],
        (None, "RIAGENDR"): [("1", "Tableless")],
    }
    rows += [
        (v, table, *entry)
        for (table, v), entries in value_labels.items()
        for entry in entries
    ]
    skip_rules = [
        ("DIQ010", "2", "dq001 "),
        ("DIQ010", "2", "DQ001"),
        ("DQ001", "7", "DQ002"),
        ("DQ001", "5", "DQ009"),
        ("DQ004", "2", "DQ002"),
        ("DQ106", "1", "End of form"),
        ("DQ108", "2.5", "End"),
        ("DQ002", ".", "DQ005"),
        ("GONE", "1", "DQ001"),
        ("SEQN", "3", "DIDAGE"),
    ]
    return (
        rows
        + rows[:5]
        + [
            (v, "DIABETES_ANSWERS", code, "No", None, None, target)
            for v, code, target in skip_rules
        ]
    )


def _source_files() -> list[tuple]:
    valid_file = write_file(["SEQN", "SIGHT"], [(n, n / 4) for n in range(25)])
    demo_variables = [
        "SEQN",
        Variable("RIAGENDR", length=3, label="Gender é"),
        "RIDAGEMN",
        text("DMDLANG", 5),
    ]
    table_files = [
        (
            "DEMO",
            write_file(
                demo_variables,
                [
                    (1, 1, 300, "N"),
                    (1, 1, 300, "N"),
                    (None, 2, 0, "\r\n"),
                    (3, 9, None, None),
                ],
            ),
        ),
        (
            "Demo",
            write_file(
                [text("dmdlang", 90), "WTEXAM", "seqn"],
                [(" é\r\nü\t", -0.1, 4), (None, None, 5)],
            ),
        ),
        ("DEMO", write_file(["SEQN", "UNUSED"], [])),
        ("DEMO", valid_file[:-3]),
        ("DEMO", None),
        ("DEMO_K", write_file(["SEQN", "A.B`C"], [(2**40, b"A" + bytes(7))])),
        (
            "PSA",
            write_file(
                ["SEQN", "KID221", "PSXTOT"],
                [(1, 62, 1.5), (2, 62.5, None), (3, None, 0)],
            ),
        ),
        (
            "psa",
            write_file(
                [text("KID221", 12), "SEQN", text("PSXNOTE", 9)],
                [("85 or more", 4, "a\r\r\n\nb \r\n")],
            ),
        ),
        ("CLASH", write_file(["SEQN", "MIXED"], [(1, 1)])),
        ("CLASH", write_file(["SEQN", text("MIXED", 2)], [])),
        ("PARTS", write_file(["SEQN", "POOLID"], [(1, 1.5)])),
        ("HOLLOW", write_file(["SEQN"], [])),
        ("BROKEN", b"<html>This page has moved</html>" * 40),
        ("BROKEN", b""),
        ("BROKEN", valid_file[:700]),
        ("BROKEN", write_file([text("WIDE", 100)], [("x" * 100,)])[:-80]),
        (
            "KEYLESS",
            write_file(
                [text("ANSWER", 1)], [("1",), (None,), ("2",)] + [(None,)] * 100
            ),
        ),
        (
            "MEDS",
            write_file(["DOSE", "POOLID", "SAMPLEID"], [(n, 4, n) for n in range(40)]),
        ),
        ("LISTED", valid_file),
        ("EYES", valid_file),
        ("eyes", write_file(["SEQN", "COLOUR"], [(100, 3)])),
        ("eyes", None),
        ("EARS", valid_file),
        ("ears", write_file([text("SIGHT", 4)], [("good",)])),
        ("BIG_A", valid_file),
        ("BIG_1", valid_file),
        ("BIG_B", None),
        ("GEOAIR", valid_file),
        ("../odd name/é*", valid_file),
        ("L" * 128 + "A", valid_file),
        ("l" * 130, valid_file),
        (None, valid_file),
    ]
    start = datetime(2024, 1, 1, 23, 30, tzinfo=timezone.utc)
    public_files = [
        (
            1000 - 7 * index if index % 2 else index,
            name,
            None if index == 9 else f"https://files.invalid/{str(name).upper()[:4]}",
            None if index == 1 else f"{2000 + index % 3}-{2001 + index % 3}",
            "public",
            None if index % 7 == 0 else start + timedelta(hours=index * 5 % 4 * 13),
            content,
        )
        for index, (name, content) in enumerate(table_files)
    ]
    return public_files + [
        (2000, "GEO", None, None, "limited", start),
        (2001, None, None, None, "limited"),
    ]


def _text_files() -> list[tuple]:
    codebook_header = "Variable\tTableName\tCodeOrValue\tValueDescription\tCount\tCumulative\tSkipToItem\n"
    link_header = "Subject\tObject\tOntology\n"
    return [
        (
            "metadata",
            "variables_codebooks.tsv",
            codebook_header
            + (
                'DMDEDU\tdemographics\t5\t"A ""high""\tdegree\r\nabroad"\t-4\t007\t""\n\n\r\n'
                'DMDEDU\tDEMOGRAPHICS\t8\tStill "learning"\t\t\t\n'
                'DMDEDU\tDEMOGRAPHICS\t1\t\t"12"\t\tNA\r\n'
                "DRXMEAL\tFOOD_RECORDS\t0 to 9\tRange of Values\t\t\t\n"
                "DRXSRC\tFOOD_RECORDS\t4\tShop\t99\t99\t\n"
                "DIQ010\tDIABETES_ANSWERS\t\tNo code\t\t\t\n"
                '\tDEMO\t1\tNameless\t\t\t\nNEW\tNEWER\t1\t"Yes" indeed"\t\t\t\n'
                "A\tB\t1\tBad\t2147483648\t\t\nA\tB\t1\tBad\t 1\t\t\n"
                'A\tB\t1\tBad\t\t+1\t\nA\tB\t1\tBad\t"1\n"\t\t\n'
                'A\tB\nA\tB\n\t\t\t\t\t\t\t\n""\n\t\t\t\t\t\t\n'
                'A\tB\t1\tOpen\t\t\t"never closed\nA\tB\n'
            ),
        ),
        (
            "metadata",
            "variables_codebooks.tsv",
            '"TableName"\t"Variable"\tExtra\r\nDEMO\tRIAGENDR\tx\r',
        ),
        ("metadata", "variables_codebooks.tsv", ""),
        (
            "metadata",
            "tables.tsv",
            'Table\tTableName\tBeginYear\n"""demo"""\tPeople\t1999\n'
            'DEMO\t"People"\t01999\nPSA\tTest\t19x9\nELSE\tElse\t',
        ),
        (
            "metadata",
            "variables.tsv",
            (
                "Variable\tTable\tVariableID\tTags\tEnglishText\t\n"
                'riagendr \t"""DEMO"""\tid-1\t""""\t"Two\nlines"\t\n'
                "SEQN\tPSA\t\t\t a\rb \t\nSHORT\n"
            ),
        ),
        ("ontology-tables", "README.md", "# About\n\nNot\ta table\n"),
        (
            "ontology-tables",
            "ontology_edges.tsv",
            link_header
            + 'A\tB\tX\nB\tC\tX\nC\tA\tX\nD\tD\tX\nD\t\tX\n"E\tA"\tX\nE\tA\nD\tA\t',
        ),
        (
            "ontology-tables",
            "ontology_entailed_edges.tsv",
            "Object\tSubject\tOntology\nB\tA\tX\nB\tA\tX\nA\tA\tX\nD\tA\tX\n",
        ),
        ("ontology-tables", "ontology_dbxrefs.tsv", link_header + "A\tZ:1\tX\n"),
        (
            "ontology-tables",
            "ontology_dbxrefs.tsv",
            "Subject\tObject\tConfidence\nA\tZ:2\t0.50\nB\tZ:3\t1\nB\tZ:3\tbad\textra\n",
        ),
        (
            "ontology-tables",
            "ontology_labels.tsv",
            "Subject\tObject\tDirect\tInherited\nA\t a \t3\tNA\nB\tb\t\t12\nC\tc\t-1\t1.5\n",
        ),
        ("ontology-mappings", "README.md", "Nothing\n"),
        (
            "ontology-mappings",
            "variables_mappings.tsv",
            "Variable\tTable\tMappingScore\nV\tT\t0.80\nV\tT\t1\n",
        ),
        (
            "ontology-mappings",
            "dental_mappings.tsv",
            "Variable\tChecked\tTooth\r\nV\tTRUE\t30\r\n\r\nW\t\t\r\nshort\r\n",
        ),
        (
            "ontology-mappings/non-mappings",
            "left_out.tsv",
            "Variable\tTable\nV\nV\tT\n",
        ),
    ]


def _ontology_links() -> list[tuple]:
    chain_edges = [(f"T:{n + 1:02d}", f"T:{n:02d}") for n in range(20)]
    extra_edges = [
        ("T:15", "T:04"),
        ("T:05", "T:05"),
        ("C:1", "C:2"),
        ("C:2", "C:3"),
        ("C:3", "C:1"),
        ("C:3", "T:02"),
        ("T:00", "UNKNOWN:1"),
        (None, "T:01"),
        ("T:01", None),
        ("T:01", "T:00"),
    ]
    labels = [(f"T:{n:02d}", f"term {n}") for n in range(18)] + [
        ("T:02", "Kidney Finding "),
        ("T:12", "kidney finding"),
        ("C:1", None),
        ("C:2", "loop"),
        (None, "kidney finding"),
        ("LONE:1", "sugar level"),
    ]
    xref_path = [f"X:{n * 7 % 31:02d}" for n in range(31)]
    xrefs = [
        *zip(xref_path, xref_path[1:]),
        ("S:1", "S:1"),
        ("P:2", "P:1"),
        ("P:1", "P:2"),
        ("Q:1", None),
        ("é", "z"),
    ]
    links = {"edge": chain_edges + extra_edges, "label": labels, "dbxref": xrefs}
    return [
        (subject, kind, value)
        for kind, pairs in links.items()
        for subject, value in pairs
    ]

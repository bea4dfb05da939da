"""End-to-end CLI tests, from delivered source files to SQL queries on the warehouse."""

import pytest
from pyspark.errors import PySparkException

from answermill.cli import main
from answermill.sources.delivery import read_manifest
from answermill.sources.export import read_tsv
from tests.support.compare import assert_rows
from tests.support.transport_files import write_file

FILES = {
    "manifest.tsv": (
        b"Table\tDataURL\tYears\tAccess\n"
        b"DEMO\thttps://files.invalid/1999/DEMO.xpt\t1999-2000\t\n"
        b"demo\t/2001/DEMO.xpt\t2001-2002\t\n"
        b"DEMO\t/2003/absent.xpt\t2003-2004\t\n"
        b"HUGE\t/2001/DEMO.xpt\t2001-2002\t\n"
        b"SECRET\t\t\tlimited\n"
    ),
    "exclusions.tsv": b"TableName\tReason\nHUGE\tToo big",
    "files/1999/DEMO.xpt": write_file(["SEQN", "SEX"], [(1, 1), (2, 2)]),
    "files/2001/DEMO.xpt": write_file(["sex", "SEQN"], [(2, 3)]),
    "release/metadata/tables.tsv": b"Table\tTableName\nDEMO\tPeople\n",
    "release/metadata/variables_codebooks.tsv": (
        b"Variable\tTableName\tCodeOrValue\tValueDescription\nSEX\tDEMO\t2\tWoman\n"
    ),
    "release/ontology-tables/ontology_edges.tsv": b"Subject\tObject\tOntology\nA\tB\tX\n",
}
EXPECTED_RESPONDENTS = [
    (1, "1", "1999-2000"),
    (2, "Woman", "1999-2000"),
    (3, "Woman", "2001-2002"),
]


def test_cli_end_to_end(spark, tmp_path, capsys):
    for name, content in FILES.items():
        path = tmp_path / "delivery" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    delivery_args = [*warehouse_args, "--delivery", str(tmp_path / "delivery")]

    assert main(["build", *delivery_args]) == 0
    main(
        [
            "sql",
            *warehouse_args,
            "SELECT * FROM translated_demo",
            "--output",
            str(tmp_path / "answer"),
        ]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "answer")), EXPECTED_RESPONDENTS)

    main(["ingest", *delivery_args, "--backfill"])
    assert main(["audit", *warehouse_args]) == 1
    assert "untranslated_table" in capsys.readouterr().out
    main(["translate", *warehouse_args, "--missing"])
    assert capsys.readouterr().out == "Translated: HUGE\n"

    main(["translate", *warehouse_args, "--table", "DEMO", "--into", "COPY"])
    assert "Woman" in capsys.readouterr().out
    main(["export", *warehouse_args, "translated", "COPY", str(tmp_path / "export")])
    export_dir = capsys.readouterr().out.strip()
    assert_rows(
        read_tsv(spark, export_dir, "seqn int, sex string, years string"),
        EXPECTED_RESPONDENTS,
    )

    codebook_path = tmp_path / "delivery/release/metadata/variables_codebooks.tsv"
    codebook_path.write_bytes(codebook_path.read_bytes() + b"SEX\tDEMO\t1\tMan\n")
    main(["release", *delivery_args])
    assert capsys.readouterr().out == "Retranslated: DEMO\n"
    main(["metadata", *delivery_args])
    main(["sql", *warehouse_args, "SELECT table_name FROM metadata_variable_catalog"])
    assert "HUGE" in capsys.readouterr().out

    main(["refresh", *delivery_args])
    assert "HUGE|retired" in capsys.readouterr().out
    main(["preview", *warehouse_args, "DEMO"])
    assert "Man" in capsys.readouterr().out
    main(["compare", *warehouse_args, str(tmp_path / "nothing")])
    assert "DEMO" in capsys.readouterr().out
    main(["register", *warehouse_args, "--prefix", "cli_"])
    assert spark.table("cli_translated.demo").count() == 3

    main(["bucket", *warehouse_args, "raw", "DEMO", "--buckets", "2"])
    main(["fit", *warehouse_args, "seqn ~ sex", "FROM translate_demo()"])
    assert "sex=Woman" in capsys.readouterr().out
    main(["load-release", *warehouse_args, str(tmp_path / "delivery/release")])
    assert "ValueDescription" in capsys.readouterr().out
    main(["read", str(tmp_path / "delivery/files")])
    assert "|SEQN|SEX|" in capsys.readouterr().out


def test_query_command_runs_predefined_query(spark, awkward_dir, capsys):
    main(["query", "cohort.cohort_attrition", "--inputs", awkward_dir])
    assert "clear_answer" in capsys.readouterr().out


def test_malformed_manifest_record_raises(spark, tmp_path):
    (tmp_path / "manifest.tsv").write_text("Table\tDataURL\nDEMO\ta.xpt\nDEMO b.xpt\n")
    with pytest.raises(PySparkException, match="record 2: too_few_fields"):
        read_manifest(spark, str(tmp_path / "manifest.tsv"), str(tmp_path)).collect()

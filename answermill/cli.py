"""Command-line interface: `python -m answermill COMMAND ...`."""

from __future__ import annotations

import argparse
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from answermill.conventions import RESPONDENT_KEY
from answermill.jobs import translation
from answermill.jobs.audit import audit, has_passed
from answermill.jobs.build import backfill, build, refresh
from answermill.jobs.comparison import compare_layers, list_changes
from answermill.jobs.ingest import ingest
from answermill.jobs.metadata import (
    CODEBOOK,
    DEFAULT_COLUMN_ORDERS,
    Documentation,
    load_metadata_files,
)
from answermill.jobs.ontology import load_ontology
from answermill.jobs.release import load_release
from answermill.jobs.sql_functions import register_sql_functions
from answermill.models.effects import fit_effects
from answermill.models.linear_model import fit_formula
from answermill.session import get_or_create_session
from answermill.sources.buckets import bucket_table
from answermill.sources.delivery import read_delivery
from answermill.sources.export import write_tsv
from answermill.sources.tables import read_tables
from answermill.sources.warehouse import LAYERS, METADATA, RAW, Warehouse
from answermill.sources.xport import DEFAULT_ENCODING, read_xport

MAX_DISPLAY_ROWS = 100

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if an audit has a fatal finding."""
    options = _build_parser().parse_args(argv)
    return options.run(get_or_create_session(), options) or 0


def _run_build(spark: SparkSession, options: Options) -> int:
    warehouse = Warehouse(spark, options.warehouse)
    documentation = None
    if options.inputs:
        doc_dfs = read_tables(
            spark, options.inputs, "codebook", "table_docs", "variable_docs"
        )
        documentation = Documentation(*doc_dfs)
    input_dfs = _read_inputs(spark, options, "source_files", "exclusions", "text_files")
    findings_df = build(
        warehouse,
        *input_dfs,
        documentation,
        row_ids=options.row_ids,
        column_orders=DEFAULT_COLUMN_ORDERS if options.by_position else None,
        require_ontology=options.require_ontology,
        database_prefix=options.register,
    )
    _show(findings_df.orderBy("table_name"))
    return int(not has_passed(warehouse))


def _run_refresh(spark: SparkSession, options: Options) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    input_dfs = _read_inputs(spark, options, "source_files", "exclusions")
    _show(
        refresh(warehouse, *input_dfs, warehouse.read(METADATA, CODEBOOK)).orderBy(
            "table_name"
        )
    )


def _run_backfill(spark: SparkSession, options: Options) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    input_dfs = _read_inputs(spark, options, "source_files", "exclusions")
    _show(
        backfill(warehouse, *input_dfs, warehouse.read(METADATA, CODEBOOK)).orderBy(
            "table_name"
        )
    )


def _run_ingest(spark: SparkSession, options: Options) -> None:
    input_dfs = _read_inputs(spark, options, "source_files", "exclusions")
    warehouse = Warehouse(spark, options.warehouse)
    flags = {name: getattr(options, name) for name in ("backfill", "resume", "row_ids")}
    _show(ingest(warehouse, *input_dfs, **flags).orderBy("table_name"))


def _run_metadata(spark: SparkSession, options: Options) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    (text_files,) = _read_inputs(spark, options, "text_files")
    load_metadata_files(
        warehouse, text_files, DEFAULT_COLUMN_ORDERS if options.by_position else None
    )
    load_ontology(warehouse, text_files)


def _run_load_release(spark: SparkSession, options: Options) -> None:
    profile_df = load_release(Warehouse(spark, options.warehouse), options.location)
    _show(profile_df.orderBy("folder", "file_name", "column_name"))


def _run_release(spark: SparkSession, options: Options) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    retranslated = translation.update_to_release(
        warehouse, *_read_inputs(spark, options, "text_files")
    )
    print("Retranslated:", *retranslated)


def _run_translate(spark: SparkSession, options: Options) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    codebook = warehouse.read(METADATA, CODEBOOK)
    if options.table:
        translation.translate_table(warehouse, codebook, options.table, options.into)
        _run_preview(spark, options)
    elif options.into:
        raise SystemExit("--into needs --table")
    else:
        job = (
            translation.translate_missing
            if options.missing
            else translation.translate_tables
        )
        print("Translated:", *job(warehouse, codebook))


def _run_preview(spark: SparkSession, options: Options) -> None:
    preview_df = translation.preview_table(
        Warehouse(spark, options.warehouse), options.table, options.into
    )
    _show(preview_df.orderBy("layer", "row_no"))


def _run_compare(spark: SparkSession, options: Options) -> None:
    old, new = (Warehouse(spark, root) for root in (options.earlier, options.warehouse))
    if options.table:
        _write_or_show(list_changes(old, new, options.table, options.layer), options)
    else:
        _write_or_show(compare_layers(old, new, options.layer), options)


def _run_register(spark: SparkSession, options: Options) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    if options.caseless is not None:
        warehouse.publish(options.caseless)
    warehouse.register(options.prefix)


def _run_bucket(spark: SparkSession, options: Options) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    for table in options.tables:
        bucket_table(warehouse, options.layer, table, options.key, options.buckets)


def _read(spark: SparkSession, options: Options) -> None:
    _write_or_show(read_xport(spark, options.paths, encoding=options.encoding), options)


def _run_audit(spark: SparkSession, options: Options) -> int:
    warehouse = Warehouse(spark, options.warehouse)
    _show(
        audit(warehouse, require_ontology=options.require_ontology).orderBy(
            "table_name"
        )
    )
    return int(not has_passed(warehouse))


def _run_export(spark: SparkSession, options: Options) -> None:
    df = Warehouse(spark, options.warehouse).read(options.layer, options.table)
    print(write_tsv(df, options.folder, "append" if options.append else "overwrite"))


def _run_sql(spark: SparkSession, options: Options) -> None:
    _write_or_show(_execute_statement(spark, options), options)


def _run_fit(spark: SparkSession, options: Options) -> None:
    if options.effects:
        fit = fit_effects(_execute_statement(spark, options), options.formula)
        _write_or_show(
            fit.slopes.unionByName(fit.effects, allowMissingColumns=True), options
        )
    else:
        _write_or_show(
            fit_formula(
                _execute_statement(spark, options), options.formula
            ).coefficients(),
            options,
        )


def _execute_statement(spark: SparkSession, options: Options) -> DataFrame:
    warehouse = Warehouse.open(spark, options.warehouse)
    if warehouse.has(METADATA, CODEBOOK):
        register_sql_functions(warehouse)
    return spark.sql(options.statement)


def _run_query(spark: SparkSession, options: Options) -> None:
    module_name, _, function_name = options.name.rpartition(".")
    query = pkgutil.resolve_name(f"answermill.plans.{module_name}:{function_name}")
    _write_or_show(query(spark, options.inputs), options)


def _read_inputs(spark: SparkSession, options: Options, *names: str) -> list[DataFrame]:
    if options.inputs:
        return read_tables(spark, options.inputs, *names)
    return [read_delivery(spark, options.delivery, name) for name in names]


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        _show(df)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args, input_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    source_group = input_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--inputs", help="a folder of input tables in Parquet")
    source_group.add_argument(
        "--delivery", help="a folder of delivered files with a manifest.tsv"
    )
    output_args.add_argument(
        "--output", help="write the result to this new folder, as Parquet"
    )

    row_id_args, position_args, ontology_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    for parent, flag, help_text in (
        (row_id_args, "--row-ids", "give each row an id that Raw and Translated share"),
        (
            position_args,
            "--by-position",
            "read metadata fields in the usual order, not by header",
        ),
        (
            ontology_args,
            "--require-ontology",
            "fail if one of the usual Ontology tables is absent",
        ),
    ):
        parent.add_argument(flag, action="store_true", help=help_text)

    parser = argparse.ArgumentParser(prog="answermill")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    build_parents = (
        warehouse_args,
        input_args,
        row_id_args,
        position_args,
        ontology_args,
    )
    add_command(
        "build", _run_build, "run every stage, from files to audit", *build_parents
    ).add_argument(
        "--register",
        nargs="?",
        const="",
        metavar="PREFIX",
        help="enter the tables in the catalog",
    )
    add_command(
        "refresh",
        _run_refresh,
        "rewrite what a new delivery changes",
        warehouse_args,
        input_args,
    )
    add_command(
        "backfill",
        _run_backfill,
        "add the excluded files to all layers",
        warehouse_args,
        input_args,
    )

    ingest_parser = add_command(
        "ingest",
        _run_ingest,
        "load transport files into Raw",
        warehouse_args,
        input_args,
        row_id_args,
    )
    mode_group = ingest_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--backfill", action="store_true", help="add the excluded files"
    )
    mode_group.add_argument(
        "--resume", action="store_true", help="keep the tables that are complete"
    )

    add_command(
        "metadata",
        _run_metadata,
        "load a release's text files",
        warehouse_args,
        input_args,
        position_args,
    )
    load_release_parser = add_command(
        "load-release", _run_load_release, "load and profile text files", warehouse_args
    )
    load_release_parser.add_argument(
        "location", help="the folder of a release, plain or compressed"
    )
    add_command(
        "release",
        _run_release,
        "merge a codebook release and retranslate",
        warehouse_args,
        input_args,
    )

    translate_parser = add_command(
        "translate", _run_translate, "turn codes into labels", warehouse_args
    )
    scope_group = translate_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--missing", action="store_true", help="only tables without a copy"
    )
    scope_group.add_argument("--table", help="only this Raw table, with a preview")
    translate_parser.add_argument("--into", help="the Translated table for --table")

    add_command(
        "audit", _run_audit, "check the stored layers", warehouse_args, ontology_args
    )

    preview_parser = add_command(
        "preview",
        _run_preview,
        "show a table's first rows in both layers",
        warehouse_args,
    )
    preview_parser.add_argument("table")
    preview_parser.set_defaults(into=None)

    compare_parser = add_command(
        "compare",
        _run_compare,
        "count what changed since a copy",
        warehouse_args,
        output_args,
    )
    compare_parser.add_argument(
        "earlier", help="the root folder of the earlier warehouse"
    )
    compare_parser.add_argument("--layer", choices=LAYERS, default=RAW)
    compare_parser.add_argument(
        "--table", help="list the records that this table lost or gained"
    )

    register_parser = add_command(
        "register", _run_register, "enter the tables in the catalog", warehouse_args
    )
    register_parser.add_argument(
        "--prefix", default="", help="what the layers' databases begin with"
    )
    register_parser.add_argument(
        "--caseless",
        nargs="*",
        choices=LAYERS,
        help="the layers whose text compares without case",
    )

    bucket_parser = add_command(
        "bucket",
        _run_bucket,
        "store tables for joins without a shuffle",
        warehouse_args,
    )
    bucket_parser.add_argument("layer", choices=LAYERS)
    bucket_parser.add_argument("tables", nargs="+")
    bucket_parser.add_argument("--key", default=RESPONDENT_KEY)
    bucket_parser.add_argument("--buckets", type=int, required=True)

    read_parser = add_command(
        "read", _read, "read transport files where they lie", output_args
    )
    read_parser.add_argument("paths", nargs="+", help="files or folders")
    read_parser.add_argument("--encoding", default=DEFAULT_ENCODING)

    export_parser = add_command(
        "export", _run_export, "write a table as tab-separated text", warehouse_args
    )
    export_parser.add_argument("layer", choices=LAYERS)
    export_parser.add_argument("table")
    export_parser.add_argument("folder")
    export_parser.add_argument(
        "--append", action="store_true", help="add to the current export"
    )

    sql_parser = add_command(
        "sql",
        _run_sql,
        "query the tables, named <layer>_<table>",
        warehouse_args,
        output_args,
    )
    sql_parser.add_argument("statement")

    fit_parser = add_command(
        "fit",
        _run_fit,
        "fit a formula to the rows of a query",
        warehouse_args,
        output_args,
    )
    fit_parser.add_argument("formula", help="such as 'y ~ x + factor(a) * factor(b)'")
    fit_parser.add_argument("statement")
    fit_parser.add_argument(
        "--effects", action="store_true", help="for factors with very many levels"
    )

    query_parser = add_command(
        "query", _run_query, "run a ready-made query", output_args
    )
    query_parser.add_argument(
        "name", help="module and function, such as quality.null_profile"
    )
    query_parser.add_argument(
        "--inputs", required=True, help="a folder of input tables in Parquet"
    )
    return parser

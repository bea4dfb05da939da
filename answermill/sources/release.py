"""File names, expected headers and typed tables for a metadata release."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answermill.sources.delimited import (
    INTEGER_FIELDS,
    QUOTED_FILES_FOLDER,
    FileKind,
    ParsedFiles,
    good_records,
)
from answermill.sources.scratch import ScratchFolder

METADATA_FOLDER = QUOTED_FILES_FOLDER
ONTOLOGY_FOLDER = "ontology-tables"
MAPPING_FOLDER = "ontology-mappings"


@dataclass(frozen=True)
class MetadataFileSpec:
    """A metadata file kind and its mapping from table columns to source header names."""

    file_name: str
    fields: dict[str, str]

    @property
    def key(self) -> FileKind:
        """The (folder, file_name) pair that identifies this file kind."""
        return METADATA_FOLDER, self.file_name

    @property
    def header(self) -> tuple[str, ...]:
        """The expected header names."""
        return tuple(self.fields.values())

    def parse(self, text_files_df: DataFrame, scratch: ScratchFolder) -> ParsedFiles:
        """Parse the release's files of this kind, keeping both valid and invalid records."""
        return ParsedFiles(text_files_df, {self.key: self.header}, scratch)

    def table(self, parsed_files: ParsedFiles) -> DataFrame:
        """Return the typed, valid records from all files of this kind, including duplicates."""
        return self._typed(parsed_files.good_records(self.key, self.fields))

    def read(self, text_files_df: DataFrame) -> DataFrame:
        """Read the `table` result directly from the files, when only valid records are needed."""
        matches_kind = (F.col("folder") == METADATA_FOLDER) & (
            F.col("file_name") == self.file_name
        )
        return self._typed(good_records(text_files_df.where(matches_kind), self.fields))

    def _typed(self, records_df: DataFrame) -> DataFrame:
        integer_columns = [
            column for column, name in self.fields.items() if name in INTEGER_FIELDS
        ]
        return records_df.withColumns(
            {column: F.col(column).try_cast("int") for column in integer_columns}
        )


CODEBOOK_FILE = MetadataFileSpec(
    "variables_codebooks.tsv",
    {
        "variable_name": "Variable",
        "table_name": "TableName",
        "code_or_value": "CodeOrValue",
        "value_description": "ValueDescription",
        "code_count": "Count",
        "cumulative_count": "Cumulative",
        "skip_to_item": "SkipToItem",
    },
)
TABLE_FILE = MetadataFileSpec(
    "tables.tsv",
    {
        "table_name": "Table",
        "table_title": "TableName",
        "begin_year": "BeginYear",
        "end_year": "EndYear",
        "data_group": "DataGroup",
        "use_constraints": "UseConstraints",
        "doc_file": "DocFile",
        "data_file": "DataFile",
        "date_published": "DatePublished",
    },
)
VARIABLE_FILE = MetadataFileSpec(
    "variables.tsv",
    {
        "variable_name": "Variable",
        "table_name": "Table",
        "sas_label": "SASLabel",
        "english_text": "EnglishText",
        "use_constraints": "UseConstraints",
        "target_group": "Target",
        "tag_list": "Tags",
        "processed_text": "ProcessedText",
        "variable_ref": "VariableID",
        "is_phenotype": "IsPhenotype",
        "ontology_mapped": "OntologyMapped",
    },
)
METADATA_FILES = (CODEBOOK_FILE, TABLE_FILE, VARIABLE_FILE)

_LINK_HEADER = ("Subject", "Object", "Ontology")
_LABEL_HEADER = (
    "Subject",
    "Object",
    "IRI",
    "DiseaseLocation",
    "Ontology",
    "Direct",
    "Inherited",
)
_MAPPING_HEADER = (
    "Variable",
    "Table",
    "SourceTermID",
    "SourceTerm",
    "MappedTermLabel",
    "MappedTermCURIE",
    "MappedTermIRI",
    "MappingScore",
    "Tags",
    "Ontology",
)

# Expected columns of the publisher's files, keyed by (folder, file_name).
EXPECTED_HEADERS = {
    **{spec.key: spec.header for spec in METADATA_FILES},
    (ONTOLOGY_FOLDER, "ontology_edges.tsv"): _LINK_HEADER,
    (ONTOLOGY_FOLDER, "ontology_entailed_edges.tsv"): _LINK_HEADER,
    (ONTOLOGY_FOLDER, "ontology_dbxrefs.tsv"): _LINK_HEADER,
    (ONTOLOGY_FOLDER, "ontology_labels.tsv"): _LABEL_HEADER,
    (MAPPING_FOLDER, "variables_mappings.tsv"): _MAPPING_HEADER,
}


def ontology_table_name(folder: str, file_name: str) -> str:
    """Return the name of the target Ontology table for a source file."""
    name = file_name.removesuffix(".tsv")
    return name.replace("ontology_", "") if folder == ONTOLOGY_FOLDER else name


def ontology_column_name(folder: str, header_name: str) -> str:
    """Map a header name to its stored column name. `Table` is reserved in most SQL clients."""
    return (
        "TableName"
        if (folder, header_name) == (MAPPING_FOLDER, "Table")
        else header_name
    )

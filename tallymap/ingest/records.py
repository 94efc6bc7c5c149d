"""Schemas and parsing for the two input CSV types: polling place lists and vote counts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.functions.numbers import parse_coordinate, parse_integer, parse_zone
from tallymap.sources.csv_files import TOO_LONG, is_usable, scan_csv
from tallymap.sources.files import FileSet

# Required source columns, mapped to their names in the data model.
PLACE_FILE_COLUMNS = {
    "NAME": "place_name",
    "ZONA": "zone",
    "LOCALIDADE": "municipality",
    "ENDERECO": "address",
    "BAIRRO": "neighborhood",
    "LATITUDE": "latitude",
    "LONGITUDE": "longitude",
}
VOTE_FILE_COLUMNS = {
    "ANO_ELEICAO": "year",
    "NR_TURNO": "round",
    "NR_SECAO": "section",
    "DS_CARGO": "office",
    "NR_VOTAVEL": "candidate_number",
    "NM_VOTAVEL": "candidate",
    "QT_VOTOS": "votes",
    "NM_LOCAL_VOTACAO": "place_name",
    "NM_MUNICIPIO": "municipality",
}


def is_csv_in(folder: str = "") -> Column:
    """Match ``*.csv`` files directly under ``folder``, which must be an empty string or end with a slash."""
    return F.col("file_path").startswith(folder) & F.col("file_path").rlike(
        rf"^\Q{folder}\E[^/]*\.csv\z"
    )


@dataclass(frozen=True)
class FileKind:
    """Required schema for one input file type, stored in the ``name`` subfolder of a delivery."""

    name: str
    columns: Mapping[str, str]
    apply_types: Callable[[DataFrame], DataFrame]

    def is_member(self) -> Column:
        return is_csv_in(f"{self.name}/")

    def scan(self, files: FileSet, headers_only: bool = False) -> DataFrame:
        """Read ``files`` with ``scan_csv``, then rename and cast the required columns to match the data model."""
        scan_df = scan_csv(files, list(self.columns), headers_only=headers_only)
        return self.apply_types(scan_df.withColumnsRenamed(dict(self.columns)))

    def records(self, scan_df: DataFrame) -> DataFrame:
        """Return the loadable records. Short records are padded; records with extra fields are skipped."""
        return scan_df.where(is_usable()).select(
            "file_path", "record_no", *self.columns.values()
        )


def find_malformed_records(scan_df: DataFrame) -> DataFrame:
    """Return skipped or padded records with their raw text, or a prefix and byte range for oversized records."""
    action = F.when(is_usable(), "padded").otherwise("skipped")
    is_oversized = (F.col("status") == TOO_LONG) & (F.col("record_no") > 0)
    return scan_df.where(
        (F.col("n_fields") != F.col("n_expected")) | is_oversized
    ).select(
        "file_path",
        "record_no",
        "n_fields",
        "n_expected",
        action.alias("action"),
        "text",
        "first_byte",
        "n_bytes",
    )


def _cast_place_columns(listed: DataFrame) -> DataFrame:
    """Parse polling place zones and coordinates, leaving names and addresses unchanged."""
    coordinates = {name: parse_coordinate(name) for name in ("latitude", "longitude")}
    return listed.withColumns({"zone": parse_zone("zone"), **coordinates})


def _cast_vote_columns(records: DataFrame) -> DataFrame:
    types = {
        "year": "int",
        "round": "int",
        "section": "int",
        "candidate_number": "int",
        "votes": "bigint",
    }
    return records.withColumns(
        {name: parse_integer(name, data_type) for name, data_type in types.items()}
    )


PLACES = FileKind("places", PLACE_FILE_COLUMNS, _cast_place_columns)
VOTES = FileKind("votes", VOTE_FILE_COLUMNS, _cast_vote_columns)

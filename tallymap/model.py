"""Explicit table schemas. No job relies on schema inference.

A *place* is a polling place, a *section* is one ballot box, and a *contest* is one office in one round of
one election year. Raw tables keep the column names of the source files.
"""

from dataclasses import dataclass

RAW_PLACES_SCHEMA = (
    "source_file string, line_no bigint, name string, description string, zona string, localidade string, "
    "qtd_secoes string, qtd_aptos string, endereco string, bairro string, latitude string, longitude string"
)
RAW_VOTES_SCHEMA = (
    "source_file string, line_no bigint, ano_eleicao int, nr_turno int, nr_secao int, ds_cargo string, "
    "nr_votavel int, nm_votavel string, qt_votos bigint, nm_local_votacao string, nm_municipio string, "
    "counted_at timestamp_ntz"
)
PLACES_SCHEMA = (
    "place_id bigint, place_name string, zone string, municipality string, address string, "
    "neighborhood string, latitude double, longitude double"
)
VOTES_SCHEMA = (
    "place_id bigint, year int, round int, section int, office string, candidate_number int, "
    "candidate string, votes bigint"
)
SELECTIONS_SCHEMA = (
    "selection_id bigint, year string, municipality string, zone string, neighborhood string, "
    "office string, section string, candidate string, place_id bigint"
)
LINK_LABELS_SCHEMA = "label_id bigint, municipality string, vote_name string, registry_name string, same_place boolean"

PLACE_COLUMNS = (
    "place_name",
    "zone",
    "municipality",
    "address",
    "neighborhood",
    "latitude",
    "longitude",
)
VOTE_COLUMNS = (
    "year",
    "round",
    "section",
    "office",
    "candidate_number",
    "candidate",
    "votes",
)

# Source location of a raw row. "First" and "last" always refer to this ordering.
LINEAGE_COLUMNS = ("source_file", "line_no")
# The columns that identify a vote row's place, and the normalized join key derived from them.
PLACE_SPELLING = ("municipality", "place_name")
PLACE_KEY = ("municipality_key", "place_key")
CONTEST = ("year", "round", "office")
# Grouping key of a result table. Votes are summed across rounds and ballot numbers.
RESULT_LINE = ("year", "office", "candidate")


@dataclass(frozen=True)
class TreeShape:
    """A published JSON format: an array of places with nested sections, each containing vote entries.

    An entry holds the year, office, candidate and votes, as an object keyed by ``entry_keys`` if set, else as an array.
    """

    name: str
    place_fields: dict[str, str]
    sections_key: str
    section_key: str
    entries_key: str
    entry_keys: tuple[str, ...] | None
    indent: int | None


# Map clients depend on the keys and file names below.
_ENTRY_KEYS = ("ano", "cargo", "candidato", "qtd")
_POINT_FIELDS = {"lat": "latitude", "lng": "longitude"}
MAP_TREE = TreeShape(
    name="map",
    place_fields={"nome": "place_name", **_POINT_FIELDS},
    sections_key="secoes",
    section_key="numero_secao",
    entries_key="votos",
    entry_keys=_ENTRY_KEYS,
    indent=4,
)
VERBOSE_TREE = TreeShape(
    name="verbose",
    place_fields={
        "nome": "place_name",
        "municipio": "municipality",
        "bairro": "neighborhood",
        "zona": "zone",
        **_POINT_FIELDS,
    },
    sections_key="secoes",
    section_key="secao",
    entries_key="votos",
    entry_keys=_ENTRY_KEYS,
    indent=2,
)
COMPACT_TREE = TreeShape(
    name="compact",
    place_fields={
        "m": "municipality",
        "n": "place_name",
        "b": "neighborhood",
        "z": "zone",
        **_POINT_FIELDS,
    },
    sections_key="s",
    section_key="sec",
    entries_key="v",
    entry_keys=None,
    indent=None,
)
MAP_FILE = "dados_votos.json"
VERBOSE_FILE = "votos_%s.json"
VERBOSE_PART_FILE = "detalhes_%s.json"
BUNDLE_FILE = "dados_votos_ultra.json"
SHARD_FILE = "dados_votos_%s.json"
MANIFEST_FILE = "manifesto.json"
MANIFEST_KEY = "total_arquivos"
MUNICIPALITY_LIST_FILE = "lista_municipios.json"
INDEX_FILE = "index.json"
PLACES_PER_FILE = 200

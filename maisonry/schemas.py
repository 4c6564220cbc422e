"""Schemas, keys and constraints for the landing and stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Table:
    """A table definition. ``columns`` holds Spark type names and ``defaults`` holds SQL expressions.

    ``part`` holds one SQL expression per partition level, such as year and then department.
    A merge reads and rewrites only the affected partitions.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    part: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


MONEY = "decimal(10,2)"
RATE = "decimal(5,3)"
YIELD = "decimal(6,3)"
COORDINATE = "decimal(9,6)"
POINT = "struct<lon:double,lat:double,srid:int>"
_NOW = "current_timestamp()"

# Landing tables (raw inputs).

MUTATIONS = Table(
    "mutations",
    {
        "line_id": "bigint",
        "annee": "smallint",
        "id_mutation": "string",
        "date_mutation": "date",
        "nature_mutation": "string",
        "valeur_fonciere": "string",
        "adresse_nom_voie": "string",
        "code_commune": "string",
        "nom_commune": "string",
        "code_departement": "string",
        "id_parcelle": "string",
        "lot1_numero": "string",
        "type_local": "string",
        "surface_reelle_bati": "string",
        "nombre_pieces_principales": "int",
        "surface_terrain": "int",
        "longitude": "double",
        "latitude": "double",
        "received_at": "timestamp",
    },
)

MUTATION_FILES = Table(
    "mutation_files",
    {
        "file_id": "bigint",
        "path": "string",
        "fetched_at": "timestamp",
        "content": "binary",
    },
)

PORTAL_PAGES = Table(
    "portal_pages",
    {
        "page_id": "bigint",
        "kind": "string",
        "annee": "smallint",
        "departement": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
)

PLACE_PAYLOADS = Table(
    "place_payloads",
    {
        "payload_id": "bigint",
        "departement": "string",
        "fetched_at": "timestamp",
        "payload": "string",
    },
)

YIELD_PAYLOADS = Table(
    "yield_payloads",
    {"payload_id": "bigint", "fetched_at": "timestamp", "payload": "string"},
)

RATE_PAGES = Table(
    "rate_pages",
    {
        "page_id": "bigint",
        "source": "string",
        "fetched_at": "timestamp",
        "html": "string",
    },
)

LANDED_TABLES = (
    MUTATIONS,
    MUTATION_FILES,
    PORTAL_PAGES,
    PLACE_PAYLOADS,
    YIELD_PAYLOADS,
    RATE_PAGES,
)

# Stored tables.

COMMUNES = Table(
    "communes",
    {
        "code_insee": "string",
        "nom": "string",
        "departement": "string",
        "region": "string",
        "population": "int",
        "latitude": COORDINATE,
        "longitude": COORDINATE,
        "geom": POINT,
        "revenu_median_annuel": MONEY,
        "revenu_annee_ref": "int",
        "updated_at": "timestamp",
    },
    key=("code_insee",),
    required=("code_insee", "nom"),
    max_lengths={"code_insee": 10, "nom": 200, "departement": 3, "region": 100},
    defaults={"updated_at": _NOW},
)

PRICES = Table(
    "prix_immobilier",
    {
        "id": "bigint",
        "code_insee": "string",
        "annee": "smallint",
        "trimestre": "smallint",
        "type_bien": "string",
        "prix_m2_moyen": MONEY,
        "prix_m2_median": MONEY,
        "nb_transactions": "int",
        "source": "string",
        "loaded_at": "timestamp",
    },
    key=("code_insee", "annee", "trimestre", "type_bien"),
    required=("code_insee", "annee", "type_bien"),
    max_lengths={"code_insee": 10, "type_bien": 20, "source": 50},
    defaults={"source": "'DVF'", "loaded_at": _NOW},
    part=("annee",),
)

RATES = Table(
    "taux_nationaux",
    {
        "date_obs": "date",
        "duree_ans": "smallint",
        "taux_moyen": RATE,
        "taux_min": RATE,
        "taux_max": RATE,
        "taux_usure": RATE,
        "source": "string",
        "scraped_at": "timestamp",
    },
    key=("date_obs", "duree_ans", "source"),
    required=("date_obs", "duree_ans", "taux_moyen", "source"),
    max_lengths={"source": 100},
    defaults={"scraped_at": _NOW},
    part=("year(date_obs) * 100 + month(date_obs)",),
)

YIELDS = Table(
    "oat_historique",
    {
        "date_obs": "date",
        "valeur": YIELD,
        "source": "string",
        "updated_at": "timestamp",
    },
    key=("date_obs",),
    required=("date_obs", "valeur"),
    max_lengths={"source": 100},
    defaults={"source": "'Banque de France'", "updated_at": _NOW},
)

FORECASTS = Table(
    "predictions_taux",
    {
        "date_prediction": "date",
        "duree_ans": "smallint",
        "taux_predit": RATE,
        "taux_lower": RATE,
        "taux_upper": RATE,
        "modele": "string",
        "run_date": "date",
    },
    key=("date_prediction", "duree_ans", "modele"),
    required=("date_prediction", "duree_ans", "taux_predit", "run_date"),
    max_lengths={"modele": 50},
    defaults={"modele": "'piecewise_linear'"},
)

RUN_LOG = Table(
    "run_log",
    {
        "id": "bigint",
        "dag_id": "string",
        "source": "string",
        "type": "string",
        "status": "string",
        "records": "int",
        "message": "string",
        "duration_s": "decimal(10,2)",
        "ran_at": "timestamp",
    },
    key=("id",),
    required=("dag_id", "source", "type", "status"),
    max_lengths={"dag_id": 100, "source": 100, "type": 50, "status": 20},
    defaults={"records": "0", "ran_at": _NOW},
)
SUCCESS = "success"

STORED_TABLES = (COMMUNES, PRICES, RATES, YIELDS, FORECASTS, RUN_LOG)

# Department code extracted from the source file's path; null for a nationwide file.
FOLDER_DEPARTMENT = "nullif(split_part(path, '/', 3), '')"

# The line-level register table, persisted in a store when it is loaded from CSV files.
REGISTER = Table(
    MUTATIONS.name,
    {**MUTATIONS.columns, "path": "string", "line_no": "int"},
    key=("path", "line_no"),
    part=("annee", FOLDER_DEPARTMENT),
)

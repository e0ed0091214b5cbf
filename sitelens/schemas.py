"""Column layouts of the delimited inputs, every column text."""

from __future__ import annotations

from pyspark.sql import types as T

# The antenna-site extract, in file order.
SITE_COLUMNS = (
    "id_site",
    "code_op",
    "nom_op",
    "num_site",
    "nom_reg",
    "nom_dep",
    "insee_dep",
    "nom_com",
    "insee_com",
    "x_lambert_93",
    "y_lambert_93",
    "latitude",
    "longitude",
    "site_2g",
    "site_3g",
    "site_4g",
    "date_maj",
)

# The tourism points-of-interest CSV, in file order.
POI_COLUMNS = (
    "Nom_du_POI",
    "Categories_de_POI",
    "Latitude",
    "Longitude",
    "Adresse_postale",
    "Code_postal_et_commune",
    "Periodes_regroupees",
    "Createur_de_la_donnee",
    "SIT_diffuseur",
    "Date_de_mise_a_jour",
    "Contacts_du_POI",
    "Classements_du_POI",
    "Description",
    "URI_ID_du_POI",
)


def text_schema(columns: tuple[str, ...] | list[str]) -> T.StructType:
    """A schema of nullable text columns."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


SITE_SCHEMA = text_schema(SITE_COLUMNS)
POI_SCHEMA = text_schema(POI_COLUMNS)

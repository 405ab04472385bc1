"""Load a product table, enforcing string lengths and numeric types and quarantining bad rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from loadloom.operators.conform import validate_rows, align_to_schema
from loadloom.operators.projection import star
from loadloom.sources.datasets import read_dataset
from loadloom.tables.warehouse import Warehouse

# Columns after the id. Spellings match the upstream product system.
PRODUCT_COLUMNS = """
    icecream_flavour VARCHAR(15), icecream_manufacturer VARCHAR(50), icecream_brand VARCHAR(50),
    icecreambrandowner VARCHAR(50), milktype VARCHAR(15), region_of_origin VARCHAR(50),
    recomendad_price DECIMAL(38,0), wholesale_price DECIMAL(38,0)
"""


def build_product_schema(require_id: bool = False) -> StructType:
    """Build the product schema. The id is nullable unless ``require_id`` is set."""
    constraint = "NOT NULL" if require_id else ""
    return StructType.fromDDL(f"icecream_id BIGINT {constraint}, {PRODUCT_COLUMNS}")


def insert_products(
    raw_products: DataFrame, warehouse: Warehouse, label: str = ""
) -> DataFrame:
    """Append valid rows to ``ice_creams`` and invalid rows to ``ice_cream_quarantine``."""
    schema = build_product_schema()
    validated = validate_rows(align_to_schema(raw_products, schema), schema)
    warehouse.table("ice_cream_quarantine").append(validated.rejected, label)
    table = warehouse.table("ice_creams")
    table.append(validated.accepted, label)
    return table.read()


def ice_cream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the products and return them without ``milktype``, with the owner column renamed."""
    raw_products = read_dataset(spark, data_dir, "ice_creams")
    products = insert_products(raw_products, Warehouse.scratch(spark))
    rename = {"icecreambrandowner": "ice_cream_brand_owner"}
    return products.select(*star(products, exclude=["milktype"], rename=rename))


def conform_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per schema violation, treating the id as required."""
    raw_products = read_dataset(spark, data_dir, "ice_creams")
    rejected = validate_rows(
        raw_products, build_product_schema(require_id=True)
    ).rejected
    return rejected.select("icecream_id", inline("violations"))

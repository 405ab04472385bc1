"""Jobs that flatten nested JSON documents of eras, houses and monarchs into tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    get,
    lit,
    posexplode,
    regexp_replace,
    trim,
    when,
)

from loadloom.functions import variants
from loadloom.functions.parsing import is_full_match, parse_iso_date
from loadloom.functions.variants import get_field, as_string
from loadloom.operators.flatten import flatten
from loadloom.operators.joins import null_safe_join
from loadloom.operators.numbering import number_rows
from loadloom.operators.ordered_lists import concat_in_order, concat_in_parts
from loadloom.operators.projection import with_columns_no_pushdown
from loadloom.scratch import materialize, scratch_released
from loadloom.sources.datasets import read_dataset
from loadloom.sources.folder import Folder
from loadloom.tables.ledger import LoadRun, load_once
from loadloom.tables.warehouse import Warehouse

FILE_ORDER = ("file_name", "era_index", "house_index", "monarch_index")
# JSON keys whose value is either a string or an array of strings.
NICKNAME = "Nickname"
CONSORT = "Consort/Queen Consort"
NAME_COLUMNS_PER_LIST = 3


def ingest_raw_documents(
    files_df: DataFrame, warehouse: Warehouse, label: str = ""
) -> DataFrame:
    """Append each ``src`` to ``raw_documents`` as a parsed ``document`` or as ``invalid_text``.

    Returns one row per stored file with its validity, root JSON type and root array length.
    """
    document = col("document")
    raw_table = warehouse.table("raw_documents")
    invalid_text = when(document.isNull(), col("src")).alias("invalid_text")
    raw_table.append(
        _parse_documents(files_df).select("file_name", document, invalid_text), label
    )
    return raw_table.read().select(
        "file_name",
        document.isNotNull().alias("is_valid"),
        variants.json_type(document).alias("root_type"),
        array_size(variants.as_array(document)).alias("element_count"),
    )


def normalize(files_df: DataFrame, warehouse: Warehouse, label: str = "") -> DataFrame:
    """Ingest new documents and rebuild the flat ``monarchs`` table from all raw documents.

    ``id`` numbers monarchs by birth date, nulls last. ``inter_house_id`` numbers them within each
    house in source file order.
    """
    ingest_raw_documents(files_df, warehouse, label)
    columns = _build_flat_columns()
    table = warehouse.table("monarchs")
    monarchs_df = unnest_monarchs(warehouse.table("raw_documents").read())
    with scratch_released():
        flat_df = materialize(
            monarchs_df.select(*FILE_ORDER, *(c.alias(n) for n, c in columns.items()))
        )
        house_numbered_df = number_rows(
            flat_df, FILE_ORDER, "inter_house_id", within=["house"]
        )
        numbered_df = number_rows(
            house_numbered_df, [col("birth").asc_nulls_last(), *FILE_ORDER], "id"
        )
        table.replace(
            numbered_df.select("id", "inter_house_id", *columns, *FILE_ORDER), label
        )
    return table.read()


def refresh(folder: Folder, warehouse: Warehouse) -> DataFrame:
    """Run ``normalize`` on any files not yet loaded and return the ``monarchs`` table."""

    def load_new_files(run: LoadRun) -> None:
        normalize(run.restrict(run.stage.documents()), warehouse, run.label)

    table = warehouse.table("monarchs")
    load_once(folder, warehouse.table("document_files"), table, load_new_files)
    return table.read()


def compare_ids(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return each current monarch with their previous ID as ``earlier_id``, or null if new."""
    previous_ids_df = previous_df.select(*FILE_ORDER, col("id").alias("earlier_id"))
    joined_df = current_df.join(previous_ids_df, list(FILE_ORDER), "left")
    return joined_df.select("id", "earlier_id", *FILE_ORDER, "house", "name", "birth")


def unnest_monarchs(documents_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per ``monarch`` variant, with its source position, ``era`` and ``house``.

    Only the name of each parent level is kept, to avoid copying parent objects into every row.
    """
    eras_df = flatten(documents_df, col("document"), "era", keep_empty).withColumns(
        {
            "era": _extract_text("Era", of="era"),
            "houses": get_field(col("era"), "Houses"),
        }
    )
    houses_df = flatten(eras_df, col("houses"), "house", keep_empty).withColumns(
        {
            "house": _extract_text("House", of="house"),
            "monarchs": get_field(col("house"), "Monarchs"),
        }
    )
    monarchs_df = flatten(houses_df, col("monarchs"), "monarch", keep_empty)
    return monarchs_df.select(*FILE_ORDER, "era", "house", "monarch")


def _build_flat_columns() -> dict[str, Column]:
    nicknames = variants.as_array(get_field(col("monarch"), NICKNAME))
    consorts = variants.ensure_array(get_field(col("monarch"), CONSORT))
    return {
        "era": col("era"),
        "house": col("house"),
        "name": _extract_text("Name"),
        **_array_to_columns("nickname", nicknames),
        "birth": _extract_date("Birth"),
        "place_of_birth": _extract_text("Place of Birth"),
        "start_of_reign": _extract_date("Start of Reign"),
        **_array_to_columns("queen_or_queen_consort", consorts),
        "end_of_reign": _extract_date("End of Reign"),
        "duration": _extract_text("Duration"),
        "death": _extract_date("Death"),
        "age_at_the_time_of_death_years": _parse_years(
            _extract_text("Age at Time of Death")
        ),
        "place_of_death": _extract_text("Place of Death"),
        "burial_place": _extract_text("Burial Place"),
    }


def _array_to_columns(prefix: str, values: Column) -> dict[str, Column]:
    return {
        f"{prefix}_{i + 1}": as_string(get(values, i))
        for i in range(NAME_COLUMNS_PER_LIST)
    }


def _parse_years(text: Column) -> Column:
    digits = trim(regexp_replace(text, "(?i)years", ""))
    return when(is_full_match(digits, "[0-9]{1,9}"), digits).cast("bigint")


def _extract_text(key: str, of: str = "monarch") -> Column:
    return as_string(get_field(col(of), key))


def _extract_date(key: str) -> Column:
    return parse_iso_date(_extract_text(key))


def _parse_documents(files_df: DataFrame) -> DataFrame:
    document = variants.parse_json_strict(col("src"), source=col("file_name"))
    return with_columns_no_pushdown(files_df, {"document": document})


def _read_monarchs(
    spark: SparkSession, data_dir: str, keep_empty: bool = False
) -> DataFrame:
    return unnest_monarchs(
        _parse_documents(read_dataset(spark, data_dir, "monarch_docs")), keep_empty
    )


def normalize_monarchs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON documents into a typed table of monarchs with sequential IDs."""
    files_df = read_dataset(spark, data_dir, "monarch_docs")
    return normalize(files_df, Warehouse.scratch(spark)).drop(*FILE_ORDER)


def flatten_keep_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hierarchy, keeping documents, eras and houses that have no children."""
    hierarchy_df = _read_monarchs(spark, data_dir, keep_empty=True)
    return hierarchy_df.select(
        *FILE_ORDER, "era", "house", _extract_text("Name").alias("name")
    )


def monarch_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode nicknames and consorts into rows, including those beyond the flat table's limit."""
    names_by_kind = create_map(
        lit("nickname"),
        get_field(col("monarch"), NICKNAME),
        lit("consort"),
        get_field(col("monarch"), CONSORT),
    )
    entries = posexplode(variants.ensure_array(col("names"))).alias(
        "entry_index", "entry"
    )
    return (
        _read_monarchs(spark, data_dir)
        .select(*FILE_ORDER, explode(names_by_kind).alias("kind", "names"))
        .select(*FILE_ORDER, "kind", entries)
        .withColumn("entry", as_string(col("entry")))
        .dropna(subset="entry")
    )


def json_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in monarch objects to help choose JSON paths and casts."""
    entries = explode(variants.as_map(col("monarch"))).alias("key_name", "value")
    return (
        _read_monarchs(spark, data_dir)
        .select("file_name", entries)
        .groupBy("key_name", variants.json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("monarch_count"),
            count_distinct("file_name").alias("file_count"),
        )
    )


def house_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each house's monarch and era counts, reign date range and order of succession."""
    reigns_df = materialize(
        _read_monarchs(spark, data_dir).select(
            "house",
            "era",
            _extract_text("Name").alias("name"),
            _extract_date("Start of Reign").alias("start"),
            _extract_date("End of Reign").alias("end"),
        )
    )
    stats_df = reigns_df.groupBy("house").agg(
        count("*").alias("monarch_count"),
        count_distinct("era").alias("era_count"),
        F.min("start").alias("first_reign_start"),
        F.max("end").alias("last_reign_end"),
    )
    sort_keys = [col("start").isNull(), "start", "name"]
    names_df = concat_in_order(reigns_df, "name", " > ", sort_keys, within=["house"])
    succession_df = names_df.select("house", col("name").alias("succession"))
    return null_safe_join(stats_df, succession_df, ["house"])


def house_succession_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each house's succession in chunks of 1,000 names to support houses of any size."""
    reigns_df = _read_monarchs(spark, data_dir).select(
        "house",
        _extract_text("Name").alias("name"),
        _extract_date("Start of Reign").alias("start"),
        *FILE_ORDER,
    )
    sort_keys = [col("start").asc_nulls_last(), "name", *FILE_ORDER]
    return concat_in_parts(
        materialize(reigns_df), "name", " > ", sort_keys, within=["house"]
    )

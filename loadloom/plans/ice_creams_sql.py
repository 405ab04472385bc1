"""DuckDB reference queries for the product jobs."""

_MAX_LENGTHS = {
    "icecream_flavour": 15,
    "icecream_manufacturer": 50,
    "icecream_brand": 50,
    "icecreambrandowner": 50,
    "milktype": 15,
    "region_of_origin": 50,
}

CATALOG = f"""
SELECT icecream_id, icecream_flavour, icecream_manufacturer, icecream_brand,
       icecreambrandowner AS ice_cream_brand_owner, region_of_origin,
       round(recomendad_price)::DECIMAL(38,0) AS recomendad_price,
       round(wholesale_price)::DECIMAL(38,0) AS wholesale_price
FROM ice_creams
WHERE {" AND ".join(f"coalesce(length({name}), 0) <= {max_length}" for name, max_length in _MAX_LENGTHS.items())}
"""

VIOLATIONS = """
SELECT icecream_id, 'icecream_id' AS column_name, 'missing' AS problem, NULL::INT AS found_length
FROM ice_creams WHERE icecream_id IS NULL
""" + "".join(
    f"""
    UNION ALL SELECT icecream_id, '{name}', 'too_long', length({name})::INT
    FROM ice_creams WHERE length({name}) > {max_length}
    """ for name, max_length in _MAX_LENGTHS.items()
)

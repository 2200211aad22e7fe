"""DuckDB SQL equivalent of the resident query."""

YOUNGEST_SO_FAR = """
    SELECT seq, person_name, min(age) OVER arrival AS min_age,
           first_value(address) OVER arrival AS first_address,
           (min({'age': age, 'seq': seq, 'address': address}) OVER arrival).address AS min_address
    FROM residents
    WHERE person_name IS NOT NULL AND age IS NOT NULL
    WINDOW arrival AS (PARTITION BY person_name ORDER BY seq)
"""

"""Helpers for building small test corpora. All words are synthetic."""

import random

import duckdb

from waycairn.llm.sql_forms import load_sql

DOCUMENTS_SCHEMA = "doc_id long, text string"
PYTHON_OPERATORS = ("Python", "Pandas", "Arrow")


def random_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoprstuñü", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def random_text(count, seed):
    return " ".join(random_words(count, seed))


def edited(words, count, seed):
    """Return a copy of ``words`` with ``count`` of them replaced by random words."""
    result = list(words)
    for i, word in zip(
        random.Random(seed).sample(range(len(words)), count),
        random_words(count, f"edit {seed}"),
    ):
        result[i] = word
    return result


def documents(tables, texts, *extra_columns):
    """Build a documents DataFrame with IDs from 0. Use ``extra_columns`` to test column name collisions."""
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"{name} string" for name in extra_columns)]
    )
    return tables.of(
        schema, [(doc_id, text, *extra_columns) for doc_id, text in enumerate(texts)]
    )


def reference_components(node_ids, edges):
    """Map each node ID to its connected component using minimum-label propagation."""
    components = {node: node for node in node_ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def run_named_sql(name, data_dir, *table_names):
    """Run the named SQL statement in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in table_names:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_sql(name)).to_arrow_table()

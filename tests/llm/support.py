"""Synthetic text generators and brute-force reference implementations of several operators."""

from itertools import combinations

import duckdb

from slottrace.llm.queries import get_reference_sql

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba ke li mo nu pa re si to vu wa ze".split()


def words(rng, count):
    """Generate synthetic words. Short words repeat often and long ones rarely."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng, num_words):
    """Generate ``num_words`` synthetic words, grouped into sentences."""
    tokens = words(rng, num_words)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def replace_random_words(rng, text, num_edits):
    """Return ``text`` with up to ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def brute_force_components(items, is_linked):
    """Return ``{id: (degree, smallest reachable id)}`` by comparing every pair of ``items``."""
    neighbours = {key: set() for key in items}
    for left, right in combinations(items, 2):
        if is_linked(items[left], items[right]):
            neighbours[left].add(right)
            neighbours[right].add(left)
    roots = {}
    for start in sorted(items):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return {key: (len(neighbours[key]), roots[key]) for key in items}


def run_reference_sql(query, folder, table):
    """Run the reference SQL for ``query`` in DuckDB against ``table`` in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return connection.sql(get_reference_sql(query)).fetchall()


def get_physical_plan(df):
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

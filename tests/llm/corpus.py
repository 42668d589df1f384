"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import duckdb

from shardtide.llm.queries import tokenizer_file
from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "id fingerprint row words spans lines digest content size kept n_words node component given"
    " origin copies signature number findings Removed `a.b`"
).split()
RANK_FILE = tokenizer_file("byte_bpe_50k.tiktoken")

_STOP_WORDS = "the of and to in is that it".split()


def generate_text(seed, num_words):
    """Generate `num_words` words of random text. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_STOP_WORDS)
            if pos % 5 == 4
            else "".join(rng.choices("bdeiklmnorstu", k=6))
        )
        for pos in range(num_words)
    )


def mutate_words(text, *positions, mark="x"):
    """Append `mark` to the words at the given positions."""
    words = text.split(" ")
    return " ".join(word + mark * (pos in positions) for pos, word in enumerate(words))


def split(text):
    """Split text into words on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def rank(doc_id):
    """Return a sort key that orders document IDs with nulls last."""
    return float("inf") if doc_id is None else doc_id


EDGE_CASE_ROWS = [
    (901, None, None),
    (902, "", "web"),
    (903, " \t\n\x0b\x0c\r", "web"),
    (None, generate_text("no id", 70), None),
    (None, generate_text("another without id", 60), "web"),
    (None, generate_text("repeated", 80), "web"),
    (904, generate_text("repeated", 80), "web"),
    (904, generate_text("repeated", 80), "web"),
    (905, generate_text("one id", 55), "books"),
    (905, generate_text("two texts", 65), "books"),
    (-906, "naïve café \x1c\x00 漢字 😀 İΣ é ", "Émigré"),
    (907, generate_text("very long", 200_000), "books"),
    (908, "z" * 30_000, "web"),
]


def create_documents_df(spark, rows):
    """Create a DataFrame from `(doc_id, text[, source])` rows, adding all `CONFLICTING_COLUMNS`."""
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMNS)]
    )
    padded_rows = [
        (*(*row, "web")[:3], *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows
    ]
    return create_df(spark, schema, padded_rows).coalesce(2)


def collect_multiset(df, *columns):
    """Collect the selected columns as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def sample(data_dir, sql):
    """Run a DuckDB query on the sample corpus and return the column names and rows."""
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages", "labels"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = conn.sql(sql)
        return result.columns, result.fetchall()

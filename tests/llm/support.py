"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12 34 -- ***",
    "nul\x00inside and no-break space \x1c\x85 end",
    "ΟΔΟΣ İstanbul STRASSE ǅ é 😀😀 漢字かな交じり文、です。",
    "it's we're THEY'LL   spaced   \n\n out,. fine!, <|endoftext|>. 1234567",
    "crlf line\r\ncrlf line\r\n",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "document row place keeper id size keys tokens high low line lines removed removed_lines"
    " pattern draw shares copies taken score lang_pred prediction counts kept spans found start end"
    " ids words length block shard floor rank part position conversation turns n_lines col a.b"
).split()


def make_documents(spark, texts, ids=None, lang="en", source="web"):
    """Create a documents DataFrame, with sequential IDs from 0 unless `ids` is given."""
    rows = [
        (doc_id, text, lang, source)
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    extra_cols = [
        create_map(lit("k"), lit(name)).alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return df.select("*", *extra_cols)


def generate_text(num_words, seed, syllables="ka lo mi ne su ta ri po ve du"):
    """Generate random words, varied enough that texts with different seeds share no phrases."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_words(text, positions, suffix="q"):
    words = text.split(" ")
    for position in positions:
        words[position] += suffix
    return " ".join(words)


def letters(number):
    """Encode a number as a word by mapping the digits 0-9 to the letters a-j."""
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def read_exported_table(export_dir, table="documents"):
    return pq.read_table(f"{export_dir}/{table}.parquet").to_pylist()


def write_corpus_export(export_dir, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{export_dir}/{name}.parquet")
    return str(export_dir)


def brute_force_components(nodes, has_edge):
    """Map each node to the first node of its connected component by comparing all pairs."""
    roots = {node: node for node in nodes}
    for i, node in enumerate(nodes):
        for prev_node in nodes[:i]:
            if roots[prev_node] != roots[node] and has_edge(prev_node, node):
                new_root, old_root = sorted(
                    (roots[prev_node], roots[node]), key=nodes.index
                )
                roots = {
                    member: new_root if root == old_root else root
                    for member, root in roots.items()
                }
    return roots

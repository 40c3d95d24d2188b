"""Text operators on workers that cannot import the package from disk."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.llm.test_text_operators import needs_tokenizers

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession, functions as F
from tierwise.llm import (byte_pairs, hard_negatives, near_duplicates, neighbours, pages, pieces, quality, ranked_search,
                          substrings, token_files)
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
docs = spark.createDataFrame([(i, f"some words of document {i}") for i in range(4)], "doc_id long, text string")
labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
vectors = spark.createDataFrame([(i, [1.0, float(i)], i % 2) for i in range(8)], "vec_id long, embedding array<double>, label int")
files = sys.argv[2] + "/files"
results = {
    "near duplicates": lambda: near_duplicates.near_duplicate_groups(docs),
    "passages": lambda: substrings.remove_repeated_passages(docs),
    "pages": lambda: pages.extract_articles(docs.selectExpr("doc_id as page_id", "text as url", "text as html")),
    "quality": lambda: quality.quality_rules(docs, labels),
    "pieces": lambda: pieces.encode_text(docs),
    "token files": lambda: token_files.read_token_files(token_files.write_token_files(docs, files), files),
    "byte pairs": lambda: byte_pairs.encode_bytes(docs),
    "neighbours": lambda: neighbours.nearest_neighbours(vectors, vectors.limit(1)),
    "negatives": lambda: hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") == 1),
    "search": lambda: ranked_search.rank_documents(docs, docs.withColumnRenamed("doc_id", "item_id").limit(1)),
}
for name, result in results.items():
    print("DONE", name, len(result().collect()), flush=True)
"""


@needs_tokenizers
def test_every_operator_brings_its_package_along(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, str(tmp_path)], cwd=tmp_path, env=env, capture_output=True,
                          text=True, timeout=300, check=False)
    assert done.stdout.count("DONE") == 10, done.stdout + done.stderr[-3000:]

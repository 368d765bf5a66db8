"""Encoded words against the tokenizers library. All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from llm import byte_pairs

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_digests_equal_the_library_for_any_characters(spark):
    rng, library = random.Random(9), Tokenizer.from_file(VOCABULARY)
    marks = ["\0", "\0\0", "!", " ", "  ", "a", "b", "é", "\n", "1", "'s", "🙂"]
    texts = ["a \0! a  b", "\0", None, "", *["".join(rng.choices(marks, k=rng.randrange(1, 40))) for _ in range(400)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for r in byte_pairs.round_trip_digests(docs, VOCABULARY).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())

"""Many meetings of similar documents that are held in one go."""

from __future__ import annotations

import pyarrow as pa

from salesmart.llm.ngram_join import _meet


def test_documents_link_only_inside_their_meeting():
    text, other = ("".join(f"{word}{n} " for n in range(40)) for word in "ab")
    rows = [(1, 7, 5, text), (2, 7, 5, text), (3, 7, 5, other), (4, 7, 6, text), (9, 8, 5, other), (3, 8, 5, other)]
    docs, turns, keys, texts = zip(*rows)
    table = pa.table(
        {"doc_id": docs, "component": docs, "turn": turns, "key": keys, "part": [0] * len(rows), "text": texts}
    )
    assert sorted(zip(*_meet(table).to_pydict().values())) == [(2, 1), (9, 3)]

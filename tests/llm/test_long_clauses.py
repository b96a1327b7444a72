"""Clauses far longer than usual. The texts are made up for the test."""

import pyarrow as pa

from cellspark.llm.text import LETTERS, words_of
from cellspark.llm.toxicity import Grammar


def patterns(*texts):
    grammar = Grammar({b"zorgle": 0.9})
    return [[form for _, form, _ in clauses] for _, _, words in words_of(pa.array(texts), LETTERS)
            for clauses in grammar.clauses(words)]


def test_words_at_the_far_end_of_a_clause_count():
    gap = "plain word " * 500
    assert patterns(f"You {gap} zorgle", f"zorgle {gap} said", f"kill {gap} them", f"You. {gap} zorgle",
                    f"kill {gap}\nthem", "zorgle", None, "", "Kill. You") == [
        ["targeted insult"], ["reported"], ["threat"], ["insult"], [], ["insult"], [], [], []]

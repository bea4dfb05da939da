"""Reference spelling-variant search that tries every deletion, without matrices or blocks."""

import re
from collections import Counter, defaultdict


def reference_tokenize(text):
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode())


def reference_variants(tokens, min_length=5, min_count=3):
    counts = {w: n for w, n in Counter(tokens).items() if n >= min_count}
    counts = {w: n for w, n in counts.items() if w and len(w) >= min_length}
    neighbours = defaultdict(set)
    deletion_index = defaultdict(set)
    for word in counts:
        for position in range(len(word)):
            deletion = word[:position] + word[position + 1 :]
            deletion_index[deletion, position].add(word)
            if deletion in counts:
                neighbours[word].add(deletion)
                neighbours[deletion].add(word)
    for words in deletion_index.values():
        for word in words:
            neighbours[word] |= words - {word}
    best = {
        w: min(neighbours[w], key=lambda other: (-counts[other], other))
        for w in counts
        if neighbours[w]
    }
    corrections = {
        word: form for word, form in best.items() if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]

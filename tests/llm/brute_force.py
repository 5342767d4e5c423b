"""Brute-force reference implementations of the operators."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict
from fractions import Fraction

from tests.brute_force import connected_components


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text) -> str:
    return (text or "").encode().lower().decode()


def words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items, length) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def quality_signals(text) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    word_ngrams = ngrams(tokens, 8)
    counts = Counter(word_ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(word_ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def near_duplicates(rows, shingle_words, threshold: Fraction) -> list[dict]:
    shingle_sets = {}
    for row in rows:
        tokens = words(ascii_lower(row["text"]))
        shingle_sets[row["doc_id"]] = (
            set(ngrams(tokens, min(shingle_words, len(tokens)))) if tokens else set()
        )
    shingle_sets.pop(None, None)
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_id,
            "kept": component_id == doc_id,
        }
        for doc_id, component_id in connected_components(shingle_sets, edges).items()
    ]


def contamination(rows, benchmark_items) -> list[dict]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    inverted_index = defaultdict(set)
    for item in benchmark_items:
        if tokens := tokenize(item["text"]):
            for ngram in ngrams(tokens, min(13, len(tokens))):
                inverted_index[ngram].add(item["item_id"])
    ngram_lengths = set(map(len, inverted_index))
    results = []
    for row in rows:
        tokens = tokenize(row["text"])
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(ngrams(tokens, length), 1):
                if ngram in inverted_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= inverted_index[ngram]
        metrics = {
            "n_words": len(tokens),
            "n_hit": len(hit_positions),
            "contaminated": bool(hit_positions)
            and 20 * len(hit_positions) >= len(tokens),
        }
        match_details = {
            "hit_words": sorted(hit_positions),
            "item_ids": sorted(item_ids - {None}),
        }
        results.append({"doc_id": row["doc_id"], **metrics, **match_details})
    return results


def find_validated_spans(text) -> list[tuple]:
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match):
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def ordered_turns(rows) -> dict:
    conversations = defaultdict(list)
    for row in rows:
        conversations[row["conv_id"]].append(
            (
                row["turn"] is None,
                row["turn"] or 0,
                row["role"] or "",
                row["text"] or "",
            )
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def chat_digests(rows) -> list[dict]:
    digests = []
    for conv_id, turns in ordered_turns(rows).items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest = {
            "n_turns": len(turns),
            "turns_sha256": sha256(
                "".join(f"{role}\n{text}\n" for role, text in turns)
            ),
        }
        digests.append(
            {
                "conv_id": conv_id,
                **turns_digest,
                "loss_chars": len(loss_text),
                "loss_sha256": sha256(loss_text),
            }
        )
    return digests


def mix_targets(sizes: dict, weights: dict, scale, max_epochs) -> dict:
    capped_targets = {}
    while True:
        remaining_budget = scale * sum(sizes.values()) - sum(capped_targets.values())
        remaining_weight = sum(
            weight for source, weight in weights.items() if source not in capped_targets
        )
        targets = {
            source: remaining_budget * weight / remaining_weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        sources_over_cap = {
            source
            for source, target in targets.items()
            if target > max_epochs * sizes[source]
        }
        if not sources_over_cap:
            return capped_targets | targets
        capped_targets |= {
            source: max_epochs * sizes[source] for source in sources_over_cap
        }

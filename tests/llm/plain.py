"""Naive pure-Python reference implementations used to verify the operators."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_for_index(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def ngrams(tokens, width):
    if not tokens:
        return []
    return [
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_near_duplicates(docs, width, threshold):
    """Compare all pairs; return (doc_id, shingle count, component's min id, degree) per document."""
    shingle_sets = [
        set(ngrams(split_words((text or "").translate(_ASCII_LOWER)), width))
        for _, text in docs
    ]
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    degrees = Counter()
    components = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        overlap = (
            len(shingle_sets[a] & shingle_sets[b])
            if min_size * denominator >= numerator * max_size
            else 0
        )
        if overlap and overlap * denominator >= numerator * (
            min_size + max_size - overlap
        ):
            degrees.update((a, b))
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    member_ids = [
        [docs[row][0] for row in component if docs[row][0] is not None]
        for component in components
    ]
    return [
        (
            doc_id,
            len(shingle_sets[row]),
            min(member_ids[row], default=None),
            degrees[row],
        )
        for row, (doc_id, _) in enumerate(docs)
    ]


def dedup_lines(docs, min_words):
    """Deduplicate lines in (doc_id, text) rows by checking every run of lines. Ids must be unique."""
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        lines = (text or "").split("\n")
        nonblank_indices = [
            index for index, line in enumerate(lines) if split_words(line)
        ]
        keys = [lines[index].strip(" \t\v\f\r") for index in nonblank_indices]
        word_counts = [len(split_words(key)) for key in keys]
        removed = set()
        for start, end in combinations(range(len(nonblank_indices) + 1), 2):
            run_hash = hash(tuple(keys[start:end]))
            if run_hash in seen and sum(word_counts[start:end]) >= min_words:
                removed.update(nonblank_indices[start:end])
            seen.add(run_hash)
        for line, next_line in pairwise(nonblank_indices):
            removed.update(
                range(line, next_line) if {line, next_line} <= removed else ()
            )
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results.append((doc_id, deduped_text if removed else text, len(removed)))
    return results


def find_contamination(docs, benchmark_items, width, slop=0):
    """Scan every position; return (doc_id, word count, matched word count, item ids) per document."""
    by_first_word = defaultdict(set)
    for item_id, text in benchmark_items:
        for window in ngrams(tokenize_for_index(text), width):
            by_first_word[window[0]].add((item_id, window))
    results = []
    for doc_id, text in docs:
        tokens, matched_positions, matched_ids = tokenize_for_index(text), set(), set()
        for start, first_word in enumerate(tokens):
            for item_id, window in by_first_word[first_word]:
                positions = [start]
                for offset, word in enumerate(window[1:], start + 1):
                    candidates = range(
                        max(offset - slop, 0), min(offset + slop + 1, len(tokens))
                    )
                    if not (
                        matches := [pos for pos in candidates if tokens[pos] == word]
                    ):
                        break
                    positions += matches
                else:
                    matched_positions.update(range(min(positions), max(positions) + 1))
                    matched_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                ",".join(sorted(map(str, matched_ids - {None}))),
            )
        )
    return results


def find_personal_data(text):
    """Return PII spans as (kind, start, end), ordered by kind then start, using simple regexes."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value):
        reversed_digits = extract_digits(value)[::-1]
        checksum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 13 <= len(reversed_digits) <= 19 and checksum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_secrets(text):
    """Scan the full text for secrets and return (kind, start, end) spans ordered by start."""
    key_pattern = r"(?ai)(?:password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        "access": (r"(AKIA[A-Z0-9]+)", 20),
        "hex": (r"([0-9a-f]+)", 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def weighted_jaccard(left, right):
    left_counts, right_counts = (
        Counter(split_words((text or "").lower()) or [""]) for text in (left, right)
    )
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


def compute_source_targets(sizes, weights, share, max_epochs):
    """Allocate the budget by weight, repeatedly redistributing any excess over ``max_epochs``."""
    targets, budget = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source, 0) > 0}
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: budget * weights[source] / total_weight for source in uncapped
        }
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            break
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        budget, uncapped = (
            budget - sum(targets[source] for source in over_cap),
            uncapped - over_cap,
        )
    return targets

"""Naive reference implementations of the text operators. They process each text whole and use no farelane code."""

import math
from collections import Counter, defaultdict
from functools import cache, lru_cache

import numpy as np

UINT64_MODULUS = 2**64


@cache
def split_mix(value):
    value = (value + 0x9E3779B97F4A7C15) % UINT64_MODULUS
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % UINT64_MODULUS
    value = (value ^ value >> 27) * 0x94D049BB133111EB % UINT64_MODULUS
    return value ^ value >> 31


def extract_phrases(text):
    phrases, start = {}, 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in phrases:
            phrases[text[start:end]], start = None, end
    return list(phrases)


@lru_cache(maxsize=8)
def signature(text):
    def hash_phrase(phrase):
        return (
            sum(
                split_mix(position << 32 | ord(character))
                for position, character in enumerate(phrase)
            )
            % UINT64_MODULUS
            >> 33
        )

    return sorted(set(map(hash_phrase, extract_phrases(text or ""))))[:128]


def fingerprint(text):
    return "-".join(map(str, signature(text)))


def estimate_similarity(text_a, text_b):
    a = set(signature(text_a))
    b = set(signature(text_b))
    bottom_k = sorted(a | b)[:128]
    return len(a & b & set(bottom_k)) / len(bottom_k) if bottom_k else 1.0


def quality_score(text, embeddings, output_weights, bias):
    def hash_word(word):
        chunks = [
            (word[start : start + 8], len(word) - start)
            for start in range(0, len(word), 8)
        ]
        values = [
            (int.from_bytes(chunk.rjust(8, b"\0"), "little"), remaining)
            for chunk, remaining in chunks
        ]
        return (
            sum(
                split_mix((split_mix(value) + remaining) % UINT64_MODULUS)
                for value, remaining in values
            )
            % UINT64_MODULUS
        )

    def hash_ngram(ngram):
        return (
            (hash_ngram(ngram[:-1]) ^ ord(ngram[-1])) * 0x9E3779B1 % 2**32
            if ngram
            else 1
        )

    text = text or ""
    word_hashes = [hash_word(word) for word in text.encode().split()]
    bigram_hashes = [
        split_mix((second - first) % UINT64_MODULUS)
        for first, second in zip(word_hashes, word_hashes[1:])
    ]
    char_ngram_hashes = [
        hash_ngram(text[start : start + length])
        for length in (3, 4)
        for start in range(len(text) - length + 1)
    ]
    buckets = (
        [2**20] * 60
        + [value >> 44 for value in word_hashes + bigram_hashes] * 6
        + [value >> 12 for value in char_ngram_hashes]
    )
    exp_logits = np.exp(
        output_weights @ embeddings[buckets].mean(axis=0, dtype=float) + bias
    )
    return exp_logits[1] / exp_logits.sum()


def languages(training_data, texts):
    """Predict ``(language, score)`` for each text, given ``(text, language)`` training pairs."""
    prototypes = defaultdict(int)
    for text, lang in training_data:
        if lang is not None:
            prototypes[lang] += _text_hypervector(text)

    def classify(vector):
        similarities = {
            lang: _cosine(vector, prototypes[lang]) for lang in sorted(prototypes)
        }
        return max(similarities, key=similarities.get), max(0.0, *similarities.values())

    return [
        classify(vector) if vector.any() else ("und", 0.0)
        for vector in map(_text_hypervector, texts)
    ]


def _text_hypervector(text):
    codes = [
        0,
        *(
            ord(character.lower()[0]) if character.isalpha() else 0
            for character in text or ""
        ),
        0,
    ]
    total = np.zeros(2048)
    for (a, b, c), count in Counter(zip(codes, codes[1:], codes[2:])).items():
        if b:
            total += (
                round(math.sqrt(count))
                * np.roll(_char_hypervector(a), 16)
                * np.roll(_char_hypervector(b), 8)
                * _char_hypervector(c)
            )
    return total


@cache
def _char_hypervector(code):
    data = b"".join(
        split_mix(32 * code + word_index).to_bytes(8, "little")
        for word_index in range(32)
    )
    return np.array([1 - 2 * int(bit) for byte in data for bit in f"{byte:08b}"])


def _cosine(a, b):
    return float(a @ b / math.sqrt((a @ a) * (b @ b)))

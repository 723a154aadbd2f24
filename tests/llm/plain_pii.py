"""Pseudonymisation on one machine, with dicts and loops in place of every join, grouping and array operation."""

import math
import string
from collections import Counter, defaultdict, namedtuple
from itertools import chain, count

import regex

from bookchit.llm.entities import find_mentions, generate_surrogate, format_surrogate
from bookchit.llm.name_candidates import (
    ARTICLES,
    NAME_WORD,
    find_name_candidates,
    is_sentence_start,
)
from bookchit.llm.pii import mask_spans

Name = namedtuple("Name", "text title pronoun parts")


def count_word_usage(texts):
    uses = defaultdict(Counter)
    for line in (line.split() for text in texts for line in text.split("\n")):
        for before, token in zip(["", *line], line, strict=False):
            word = token.strip(string.punctuation)
            if word.isalpha() and word.islower():
                uses[word]["lower"] += 1
            elif NAME_WORD.fullmatch(word) and "'" not in word:
                inner = not word.isupper() and bool(regex.search(r"[\w,;:)&]$", before))
                uses[word.lower()].update(
                    capitalised=1,
                    inner=inner,
                    article=inner and before.lower() in ARTICLES,
                )
    return uses


def score_name_evidence(uses):
    ratio = math.log2((uses["inner"] + 1) / (4 * uses["lower"] + 0.5))
    return min(max(ratio, -3), 2) - 4 * uses["article"] / (uses["inner"] + 1)


def find_candidates(text, usage):
    for title, pronoun, context, parts in find_name_candidates(
        mask_spans(text, find_mentions(text))
    ):
        weighed = [(part, score_name_evidence(usage[part.word])) for part in parts]
        weighed = [
            (part, weight)
            for part, weight in weighed
            if part.shape != "opening" or weight >= 0 or part.listed
        ]
        total = sum(
            {"inner": w + 1.5, "opening": w, "capitals": min(w, 0)}[part.shape]
            for part, w in weighed
        )
        odds = total - 4.5 if len(weighed) < 2 else 2 * total / len(weighed) - 1.5
        if parts := tuple(part for part, _ in weighed):
            yield Name(text, title, pronoun, parts), context, odds + 2.5 * bool(
                parts[0].listed
            )


def detect_names(texts, usage):
    candidates = {text: list(find_candidates(text, usage)) for text in texts}
    votes = defaultdict(list)
    for name, context, _ in chain(*candidates.values()):
        votes[get_name_words(name)].append(
            (context < 0) - bool(name.title or name.pronoun or context > 0)
        )
    things = {
        words for words, cast in votes.items() if sum(cast) >= max(2, 0.2 * len(cast))
    }
    for name, context, odds in chain(*map(candidates.get, texts)):
        if (
            name.title
            or odds + context > 0
            and (name.pronoun or context > 0 or get_name_words(name) not in things)
        ):
            yield name


def get_name_words(name):
    return tuple(part.word for part in name.parts)


def infer_gender(name, voters):
    def vote(fits, by="title"):
        votes = Counter(
            getattr(each, by)
            for each in voters
            if fits(each.text, [part.word for part in each.parts])
        )
        return (
            None
            if votes["female"] == votes["male"]
            else max("female", "male", key=votes.__getitem__)
        )

    text, title, _, parts = name
    words = [part.word for part in parts]
    return (
        (title != "unknown" and title)
        or vote(lambda _, others: others == words and len(others) > 1)
        or parts[0].listed
        or vote(lambda _, others: others == words and len(others) > 1, by="pronoun")
        or vote(lambda where, others: where == text and others == words[-1:])
        or vote(lambda _, others: others[0] == words[0] and len(others) > 1)
        or (len(parts) == 1 and name.pronoun)
        or parts[0].by_ending
    )


def reference_mentions(texts):
    """For each text its mentions as (start, end, kind, value, role), in order."""
    usage = count_word_usage(texts)
    names = list(detect_names(texts, usage))
    found = {text: set(map(tuple, find_mentions(text))) for text in texts}
    sure = {}
    unsure = {}
    weights = defaultdict(Counter)
    voters = {name for name in names if name.title or name.pronoun}
    for name in sorted(names, key=lambda name: name.parts[0].start):
        text, title, _, parts = name
        certain, gender = bool(title) or len(parts) > 1, infer_gender(name, voters)
        for part in parts:
            role = "surname" if certain and part.is_surname else gender
            (sure if certain else unsure).setdefault((text, part.word), role)
            weights[part.word][certain, role] += 10 if title else 1
            found[text] |= (
                {(part.start, part.end, "name", part.word, role)} if certain else set()
            )
    known = {
        word: max(
            (certain, weight, role) for (certain, role), weight in by_role.items()
        )[2]
        for word, by_role in weights.items()
        if score_name_evidence(usage[word]) > 0
        and by_role.total() >= 0.1 * usage[word]["capitalised"]
    }
    for text, mentions in found.items():
        for match in NAME_WORD.finditer(mask_spans(text, sorted(mentions))):
            word = match[0].lower()
            role = sure.get((text, word)) or known.get(word) or unsure.get((text, word))
            if role and (
                score_name_evidence(usage[word]) > 0
                or not is_sentence_start(text, match.start())
            ):
                mentions.add((*match.span(), "name", word, role))
    return [sorted(found[text]) for text in texts]


def reference_pseudonymise(texts, key):
    """Each text with its surrogates, and how many it got."""
    mentions = reference_mentions([text or "" for text in texts])
    entities = sorted({mention[2:] for own in mentions for mention in own})
    taken = {entity[:2] for entity in entities}
    surrogates = {}
    for attempt in count():
        if not (waiting := [entity for entity in entities if entity not in surrogates]):
            break
        for entity in waiting:
            if (
                wanted := (entity[0], generate_surrogate(key, *entity, attempt))
            ) not in taken:
                taken.add(wanted)
                surrogates[entity] = wanted[1]
    for text, own in zip(texts, mentions, strict=True):
        for start, end, *entity in reversed(own):
            text = (
                text[:start]
                + format_surrogate(
                    text[start:end], entity[0], surrogates[tuple(entity)]
                )
                + text[end:]
            )
        yield text, len(own)

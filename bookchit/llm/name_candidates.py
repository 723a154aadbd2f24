"""Extract candidate person names from a text and score their context.

Detection does not rely on a name list. A candidate is a sequence of capitalised words, which
:mod:`bookchit.llm.persons` scores using corpus-wide usage statistics. Names in caseless scripts require a title.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import regex

from bookchit.llm.names import (
    FEMALE,
    GIVEN_NAMES,
    HAN_SURNAMES,
    MALE,
    UNKNOWN,
    infer_gender_from_suffix,
    lookup_gender,
)

# Titles by gender. They precede the name in cased and caseless scripts, except in Chinese, where they follow it.
TITLES = {
    FEMALE: "Frau Madame Miss Mme Mrs Ms Señora Signora Sra Госпожа Κυρία".split(),
    MALE: "Herr Monsieur Mr Señor Signor Sir Sr Господин Κύριος".split(),
    UNKNOWN: "Dr Prof Professor".split(),
}
CASELESS_TITLES = {FEMALE: "السيدة גברת श्रीमती".split(), MALE: "السيد מר श्री".split()}
HAN_TITLES = {FEMALE: "女士 小姐".split(), MALE: ["先生"]}
# Kinship and occupation nouns by gender. Unlike titles, they often precede words that are not names.
_ROLE_NOUNS = {
    FEMALE: """aunt daughter girl girlfriend grandma grandmother lady mother niece princess queen sister wife woman
        schwester tante tochter sœur doctora hermana tía""".split(),
    MALE: """boy boyfriend brother father grandfather grandpa husband king lord nephew prince uncle
        bruder onkel sohn frère oncle hermano tío""".split(),
    UNKNOWN: """ambassador captain chancellor chief coach colleague colonel cousin detective director doctor executive
        friend governor inspector judge lieutenant mayor minister neighbor neighbour nurse officer pastor president
        reverend secretary senator sergeant""".split(),
}
# Articles in English, German, French and Spanish.
ARTICLES = "the der die das dem den ein eine le la les un une el los las una".split()
# Other words that are capitalised in headings, in dates or at the start of a sentence, but are not part of a name.
_FUNCTION_WORDS = """about after also an and as ask at because before but by call contact dear everybody everyone for
    from he hello her hey hi his however if in is it later meanwhile my nobody of on or others our please selon she
    since some somebody someone thanks that their then they this to today tomorrow was we what when where while who
    why with yesterday you your
    monday tuesday wednesday thursday friday saturday sunday
    january february march july september october november december""".split()
# Words from the lists above that are also surnames.
_AMBIGUOUS_SURNAMES = (
    "an das he judge king la le lord march mayor pastor prince".split()
)
# Nouns that indicate a location, organisation or other non-person entity.
_HEAD_NOUNS = """academy act agency airport association avenue bank bay boulevard bridge center centre church city
    college committee company corp corporation council county court department foundation gmbh group hospital hotel inc
    institute island kingdom lake library licence license llc ltd ministry mount museum new north office republic river
    road saint san school society south square states station street tower union united university valley
    version via""".split()
# Cues that precede a person's name in forms and letters, or follow it in reported speech.
_NAME_LABELS = "name: author: contact: from: to: cc: attn: patient: signed: nom: nombre: dear hello hey hi"
_SIGN_OFFS = "best cheers love regards sincerely thanks truly wishes yours"
_SPEECH_VERBS = "said says asked replied wrote writes told explained sagte schrieb dijo"
# Verbs whose object is a person.
_VERBS_BEFORE = (
    "asked emailed hired interviewed invited married met phoned thanked told"
)
_LABEL_CUE = rf"(?:{_NAME_LABELS.replace(' ', '|')}|(?:{_SIGN_OFFS.replace(' ', '|')}),|name is|thanks to)\s{{1,2}}"
_ANY_ROLE = "|".join(
    f"(?P<{gender}>{'|'.join(roles)})" for gender, roles in _ROLE_NOUNS.items()
)
_ROLE_CUE = f"(?:{_ANY_ROLE})(?:,| named| called)? "
_SPEECH_CUE = rf",? (?:{_SPEECH_VERBS.replace(' ', '|')}|et al)\b"
# A cue before the first name in a list also applies to the names that follow.
_PRECEDING_LIST_ITEMS = (
    r"(?-i:(?:\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?(?:,|,? and| &) ){0,4})"
)

# The log odds that each context cue adds.
_CUES_BEFORE = {
    _LABEL_CUE + _PRECEDING_LIST_ITEMS: 3.0,
    _ROLE_CUE: 2.0,
    rf"(?:{_VERBS_BEFORE.replace(' ', '|')}) {_PRECEDING_LIST_ITEMS}": 2.0,
    f"(?<=[,\"”»] )(?:{_SPEECH_VERBS.replace(' ', '|')}) ": 2.5,
    r"(?-i:(?<=^|[\p{Ll},;:] )(?:\p{Lu}\. ){1,3})": 3.0,
    rf"(?:{'|'.join(ARTICLES)}) ": -6.0,
    r"(?:in|near) (?!\p{L}+(?: (?-i:\p{Lu})\p{L}+){0,4}['’]s\b)": -6.0,
}
# In Spanish and Italian, "a" also precedes person names, so penalise it only in text that looks English.
_ENGLISH_CUES_BEFORE = {"an? ": -6.0}
_ENGLISH_MARKERS = " the ", "The ", " and ", " of "
_VERB_AFTER_WEIGHT = 2.5
_MAX_NAME_PARTS = 5

_BEFORE, _BEFORE_IN_ENGLISH = (
    {regex.compile(rf"(?i)(?<=\b{cue})"): weight for cue, weight in cues.items()}
    for cues in (_CUES_BEFORE, _CUES_BEFORE | _ENGLISH_CUES_BEFORE)
)
_POSITIVE_CUE = regex.compile(
    "|".join(cue.pattern for cue, weight in _BEFORE.items() if weight > 0)
)
_AFTER = regex.compile(_SPEECH_CUE)
_ROLE_BEFORE = regex.compile(rf"(?i)(?<=\b{_ROLE_CUE})")
_PRONOUN = regex.compile(
    r"\P{Lu}{1,160}?\b(?:(?P<female>[Ss]he|Her|herself)|(?P<male>[Hh]e|[Hh]is|himself))\b"
)
_WITHIN_SENTENCE = regex.compile(r"(?<=[\p{L}\p{M}\p{N},;:)&] {1,2}\(?)")
_GENDER_BY_TITLE = {
    title: gender
    for table in (TITLES, CASELESS_TITLES, HAN_TITLES)
    for gender in table
    for title in table[gender]
}
_TITLE, _CASELESS_TITLE, _HAN_TITLE = (
    "|".join(chain(*table.values())) for table in (TITLES, CASELESS_TITLES, HAN_TITLES)
)
_NO_PART = frozenset(chain(ARTICLES, _FUNCTION_WORDS, *_ROLE_NOUNS.values()))
_NO_PERSON = frozenset(_HEAD_NOUNS)
CASELESS_LETTER = r"[\p{Arabic}\p{Hebrew}\p{Devanagari}]"
_AFTER_CAPITAL = r"(?:['’]\p{Lu})?[\p{L}\p{M}]++(?!\w)"
_CAPITALISED = rf"\p{{Lu}}(?<!\w.){_AFTER_CAPITAL}"
_CASELESS = rf"{CASELESS_LETTER}(?<=\b\p{{L}})[\p{{L}}\p{{M}}]++"
_NAME_CONNECTOR = rf"-|(?:\.(?<=\b(?:{_TITLE})\.))? (?:\p{{Lu}}\. ){{0,3}}(?:(?:van|von|der|de|del|della|di|da|bin) ){{0,2}}"
# Most capitalised words are lone sentence-initial words, which are candidates only when followed by a speech cue.
_CAPITALISED_SEQUENCE = regex.compile(
    rf"\p{{Lu}}(?<!\w.)(?:{_AFTER_CAPITAL}(?:(?:(?:{_NAME_CONNECTOR}){_CAPITALISED})++|(?={_SPEECH_CUE}))"
    rf"|(?<!(?:\p{{Ll}}\.|[!?])\s.){_AFTER_CAPITAL})"
)
_CASELESS_GIVEN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names if not name.islower()
)
_CASELESS_NAME = regex.compile(
    rf"\b({_CASELESS_TITLE}) (?:(?P<part>{_CASELESS_GIVEN}) )?(?P<part>{_CASELESS})"
)
_HAN_NAME = regex.compile(rf"([{HAN_SURNAMES}])(\p{{Han}}{{0,2}}?)(?=({_HAN_TITLE}))")
_HAN_SURNAME = regex.compile(f"[{HAN_SURNAMES}]")
_OTHER_TITLES = [*chain(*CASELESS_TITLES.values(), *HAN_TITLES.values())]
NAME_WORD = regex.compile(f"{_CAPITALISED}|{_CASELESS}")
NAME_PART_SCHEMA = "start int, end int, word string, shape string, is_surname boolean, listed string, by_ending string"


class NamePart(NamedTuple):
    """One lowercased word of a candidate, with the genders inferred from the name list and from its suffix.

    ``shape`` is ``inner`` if capitalised mid-sentence, ``opening`` if sentence-initial, or ``capitals`` if all caps.
    """

    start: int
    end: int
    word: str
    shape: str
    is_surname: bool
    listed: str | None
    by_ending: str


class NameCandidate(NamedTuple):
    """A candidate name, with the genders of its title and pronoun, if any, and the log odds of its context.

    Only a sentence subject is assigned a pronoun: the first one that follows before any other possible name. A
    preceding gendered noun such as ``sister`` also counts as a pronoun.
    """

    title: str | None
    pronoun: str | None
    context: float
    parts: list[NamePart]


def find_name_candidates(text: str) -> Iterator[NameCandidate]:
    """Yield the non-overlapping name candidates in a text."""
    cues = (
        _BEFORE_IN_ENGLISH
        if any(marker in text for marker in _ENGLISH_MARKERS)
        else _BEFORE
    )
    for sequence in _CAPITALISED_SEQUENCE.finditer(text):
        for title_gender, words in _split_sequence(
            list(NAME_WORD.finditer(text, *sequence.span()))
        ):
            if title_gender or len(words) > 1 or _has_name_cue(text, words[0]):
                yield _build_candidate(
                    text, title_gender, [word.span() for word in words], cues
                )
    if any(title in text for title in _OTHER_TITLES):
        for match in _CASELESS_NAME.finditer(text):
            yield _build_candidate(
                text, _GENDER_BY_TITLE[match[1]], match.spans("part"), cues
            )
        yield from _find_han_candidates(text)


def is_sentence_start(text: str, offset: int) -> bool:
    """Return whether ``offset`` starts a sentence, where any word would be capitalised."""
    return not _WITHIN_SENTENCE.match(text, offset)


def _has_name_cue(text: str, word: regex.Match) -> bool:
    """Check for a known given name or a context cue. Capitalisation alone could also indicate a place or product."""
    return bool(
        lookup_gender(word[0].lower())
        or _AFTER.match(text, word.end())
        or _POSITIVE_CUE.match(text, word.start())
    )


def _split_sequence(
    sequence: list[regex.Match],
) -> Iterator[tuple[str | None, list[regex.Match]]]:
    """Split a sequence at titles and function words, dropping segments that cannot be person names."""
    segments = [(None, [])]
    for word in sequence:
        (title_gender, words), lowercased = segments[-1], word[0].lower()
        is_trailing_surname = (
            lowercased in _AMBIGUOUS_SURNAMES
            and word is sequence[-1]
            and (title_gender or words)
        )
        if gender := _GENDER_BY_TITLE.get(word[0]):
            segments.append(
                (
                    (
                        title_gender
                        if title_gender and not words and gender == UNKNOWN
                        else gender
                    ),
                    [],
                )
            )
        elif lowercased in _NO_PART and not is_trailing_surname:
            segments.append((None, []))
        else:
            words.append(word)
    for title_gender, words in segments:
        unique_words = {word[0].lower() for word in words}
        if title_gender and words:
            yield title_gender, words[:_MAX_NAME_PARTS]
        elif (
            0 < len(words) == len(unique_words) <= _MAX_NAME_PARTS
            and not unique_words & _NO_PERSON
        ):
            yield None, words


def _build_candidate(
    text: str, title_gender: str | None, spans: list[tuple[int, int]], cues: dict
) -> NameCandidate:
    name_start, name_end = spans[0][0], spans[-1][1]
    context_score = sum(
        weight for cue, weight in cues.items() if cue.match(text, name_start)
    )
    context_score += _VERB_AFTER_WEIGHT * bool(_AFTER.match(text, name_end))
    # A verb after a multi-word candidate does not show whether a sentence-initial first word belongs to the name.
    has_cue = title_gender or (
        context_score > 0 if len(spans) == 1 else _POSITIVE_CUE.match(text, name_start)
    )
    surname_start = text.rfind(" ", name_start, name_end) + 1 or (
        name_start if title_gender else spans[-1][0]
    )
    parts = []
    for start, end in spans:
        is_sentence_initial = (
            start == name_start and not has_cue and is_sentence_start(text, start)
        )
        word = text[start:end].lower()
        shape = "opening" if is_sentence_initial else "inner"
        shape = "capitals" if text[start:end].isupper() else shape
        parts.append(
            NamePart(
                start,
                end,
                word,
                shape,
                start >= surname_start,
                lookup_gender(word),
                infer_gender_from_suffix(word),
            )
        )
    return NameCandidate(
        title_gender,
        _infer_pronoun_gender(text, name_start, name_end),
        context_score,
        parts,
    )


def _infer_pronoun_gender(text: str, name_start: int, name_end: int) -> str | None:
    if (role := _ROLE_BEFORE.match(text, name_start)) and role.lastgroup != UNKNOWN:
        return role.lastgroup
    pronoun = (
        _PRONOUN.match(text, name_end)
        if is_sentence_start(text, role.start(UNKNOWN) if role else name_start)
        else None
    )
    return pronoun and pronoun.lastgroup


def _find_han_candidates(text: str) -> Iterator[NameCandidate]:
    """Yield Chinese names and their repeats. Lacking spaces, match a surname and up to two characters before a title."""
    titled_names = {match.start(): match[0] for match in _HAN_NAME.finditer(text)}
    genders = {
        match[0]: _GENDER_BY_TITLE[match[3]] for match in _HAN_NAME.finditer(text)
    }
    end = 0
    for start in (
        surname.start()
        for surname in _HAN_SURNAME.finditer(text if titled_names else "")
    ):
        repeats = (
            name
            for name in (text[start : start + 3], text[start : start + 2])
            if name[1:] and name in genders
        )
        if (name := titled_names.get(start) or next(repeats, "")) and start >= end:
            end = start + len(name)
            surname = NamePart(start, start + 1, name[0], "inner", True, None, UNKNOWN)
            given_name = NamePart(
                start + 1, end, name[1:], "inner", False, None, UNKNOWN
            )
            yield NameCandidate(
                genders[name], None, 0.0, [surname, given_name][: len(name)]
            )

"""Infer gender from a name's spelling, and generate replacement names of the same gender and script."""

import unicodedata
from random import Random
from typing import NamedTuple

FEMALE = "female"
MALE = "male"
SURNAME = "surname"
UNKNOWN = "unknown"

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """alice amelia anna barbara camille carmen charlotte chiara claire elena elizabeth emily emma
        fatima francesca giulia hannah isabel jennifer jessica julia karen laura linda lisa lucía margaret maria maría
        marie mary olivia patricia priya sarah sofia sophie susan ursula""".split(),
    (
        "LATIN",
        MALE,
    ): """ahmed andrew antonio carlos charles daniel david francesco françois george giovanni giuseppe
        hans henry jacques james javier john josé joseph juan jürgen klaus luis marco matthew michael miguel mohammed
        pablo paul peter pierre richard robert stefan thomas william wolfgang""".split(),
    (
        "LATIN",
        UNKNOWN,
    ): "alex casey charlie dominique jamie jordan kim morgan robin sam sasha taylor".split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    (
        "CYRILLIC",
        MALE,
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    (
        "GREEK",
        FEMALE,
    ): "αικατερίνη άννα βασιλική δήμητρα ελένη ιωάννα μαρία σοφία".split(),
    (
        "GREEK",
        MALE,
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος".split(),
    ("ARABIC", FEMALE): "خديجة زينب سارة عائشة فاطمة ليلى مريم".split(),
    ("ARABIC", MALE): "أحمد إبراهيم حسين خالد محمد مصطفى يوسف".split(),
    ("HEBREW", FEMALE): "אסתר יעל לאה מיכל מרים רבקה רחל".split(),
    ("HEBREW", MALE): "אברהם דוד יוסף יעקב יצחק משה שמואל".split(),
    ("DEVANAGARI", FEMALE): "अंजली अनीता नेहा प्रिया मीना सीता सुनीता".split(),
    ("DEVANAGARI", MALE): "अनिल अमित रमेश राजेश राहुल संजय सुरेश".split(),
}
# Given-name suffixes mostly associated with one gender, in Latin, Cyrillic and Greek script.
GIVEN_NAME_SUFFIXES = {
    FEMALE: tuple(
        "a ah anne beth cy een elle ette ie ine ise ly lyn а я α η ω".split()
    ),
    MALE: tuple(
        "am an as ck el er ert in ld o on or os ph rd us в г д й л м н р с ς".split()
    ),
}
# Common Chinese surnames.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙朱胡郭林罗郑梁谢宋唐韩冯邓曹彭"
# Characters that are common in Chinese given names.
HAN_GIVEN_NAME_CHARS = {
    FEMALE: "芳娜敏静丽艳娟霞秀玲婷雪慧琳颖倩",
    MALE: "伟强磊军勇杰涛超刚辉鹏峰斌浩俊健",
}


class _Phonology(NamedTuple):
    consonants: str
    vowels: str
    given_endings: tuple[str, str]
    surname_endings: tuple[str, str]
    female_surname_marks: tuple[str, ...]


# Letters and suffixes for synthetic names. Suffix pairs are ordered (female, male).
_PHONOLOGY_BY_SCRIPT = {
    "LATIN": _Phonology("bdfgklmnprstv", "aeiou", ("lia", "rio"), ("son", "son"), ()),
    "CYRILLIC": _Phonology(
        "бвгдзклмнпрст", "аеиоу", ("лина", "мир"), ("нова", "нов"), ("а", "я")
    ),
    "GREEK": _Phonology(
        "βγδζκλμνπρστ", "αεηιο", ("νία", "λής"), ("πούλου", "πουλος"), ("ου", "α", "η")
    ),
    "ARABIC": _Phonology("بجدرزسفكلمن", "اوي", ("نة", "ر"), ("ني", "ني"), ()),
    "HEBREW": _Phonology("בגדזלמנסרשת", "וי", ("לה", "אל"), ("מן", "מן"), ()),
    "DEVANAGARI": _Phonology("कगजतदनपमरलवस", "ािीुेो", ("नी", "श"), ("कर", "कर"), ()),
}
_GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}


def lookup_gender(given_name: str) -> str | None:
    """Return the gender of a lowercase given name, or ``None`` if it is unlisted or unisex."""
    return None if (gender := _GENDER_BY_NAME.get(given_name)) == UNKNOWN else gender


def infer_gender_from_suffix(given_name: str) -> str:
    """Infer the gender of a lowercase given name from its suffix."""
    return next(
        (
            gender
            for gender, suffixes in GIVEN_NAME_SUFFIXES.items()
            if given_name.endswith(suffixes)
        ),
        UNKNOWN,
    )


def detect_script(letter: str) -> str:
    """Return a letter's script, taken from the first word of its Unicode name."""
    return unicodedata.name(letter, "UNNAMED").split()[0]


def generate_name(name_part: str, role: str, rng: Random, attempt: int) -> str | None:
    """Generate a replacement name part with the same role and script, or return ``None`` for an unsupported script.

    The first attempt at a given name picks a real one if available. Otherwise the name is built from random syllables,
    with more syllables on later attempts.
    """
    script = detect_script(name_part[0])
    if attempt == 0 and (script, role) in GIVEN_NAMES:
        return rng.choice(GIVEN_NAMES[script, role])
    if script == "CJK":
        characters = (
            HAN_SURNAMES
            if role == SURNAME
            else HAN_GIVEN_NAME_CHARS.get(role, "".join(HAN_GIVEN_NAME_CHARS.values()))
        )
        return "".join(
            rng.choices(
                sorted(set(characters) - set(name_part)),
                k=len(name_part) + attempt // 2,
            )
        )
    if not (phonology := _PHONOLOGY_BY_SCRIPT.get(script)):
        return None
    stem = "".join(
        rng.choice(phonology.consonants) + rng.choice(phonology.vowels)
        for _ in range(2 + attempt // 2)
    )
    if role == UNKNOWN:
        return stem
    if role != SURNAME:
        return stem + phonology.given_endings[role == MALE]
    return (
        stem
        + phonology.surname_endings[
            not name_part.endswith(phonology.female_surname_marks)
        ]
    )

"""Personal name data and synthetic name generation that preserves gender and script."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from random import Random

FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
FAMILY = "family_name"


@dataclass(frozen=True)
class Script:
    """Name data for one writing system. Each dictionary maps a name kind to a space-separated list."""

    consonants: str
    vowels: str
    names: dict[str, str]
    endings: dict[str, str]
    titles: dict[str, str]
    # (masculine, feminine) suffix pairs for family names.
    inflections: tuple[tuple[str, str], ...] = ()


# Common names, gendered suffixes and honorifics for each script.
SCRIPTS = {
    "LATIN": Script(
        consonants="bcdfghjklmnprstvwz",
        vowels="aeiou",
        names={
            FEMALE: "alice amanda anna ayu barbara camille carmen claire claudia dewi elena elizabeth emily emma "
            "fatima hannah isabel jane jennifer jessica julia karen laura linda lisa lucía maria maría marie mary "
            "monika olivia patricia putri sabine sarah siti sofia sophie susan",
            MALE: "agus ahmad andreas andrew antonio budi carlos charles christopher daniel david françois george "
            "hans james javier jean john josé joseph juan jürgen klaus luis mark michael muhammad nicolas paul "
            "peter pierre richard robert stefan thomas william wolfgang",
            FAMILY: "adler bennett castillo dubois ellison fontaine gunawan hartmann iglesias keller lambert moreno "
            "navarro osborne prescott quintero richter santoso thornton vogel wijaya",
        },
        endings={
            FEMALE: "a ina ella ette",
            MALE: "o us an ert",
            FAMILY: "son er ez ard ton",
        },
        titles={
            FEMALE: "Mrs Ms Miss Frau Mme Madame Mlle Sra Señora Ibu",
            MALE: "Mr Herr Herrn Monsieur Sr Señor Bapak",
            GIVEN: "Dr Prof",
        },
    ),
    "CYRILLIC": Script(
        consonants="бвгдзклмнпрстф",
        vowels="аеиоу",
        names={
            FEMALE: "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна",
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
            FAMILY: "белов волков егоров зайцев козлов лебедев морозов новиков орлов соколов",
        },
        endings={FEMALE: "ина ана ия", MALE: "ан ей ил", FAMILY: "ов ев ин"},
        titles={FEMALE: "г-жа Госпожа госпожа", MALE: "г-н Господин господин"},
        inflections=(("ов", "ова"), ("ев", "ева"), ("ин", "ина"), ("ский", "ская")),
    ),
    "GREEK": Script(
        consonants="βγδκλμνπρτφχ",
        vowels="αειο",
        names={
            FEMALE: "αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία",
            MALE: "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος χρήστος",
            FAMILY: "βλάχος δημόπουλος νικολόπουλος παπαδόπουλος",
        },
        endings={FEMALE: "ία ίνα ούλα", MALE: "ίας ίνος άκης", FAMILY: "όπουλος άτος"},
        titles={FEMALE: "Κυρία κυρία", MALE: "Κύριος κύριος"},
        inflections=(("όπουλος", "οπούλου"), ("ος", "ου")),
    ),
}


def script_name(character: str) -> str:
    """Return the first word of a character's Unicode name, such as LATIN or CYRILLIC."""
    return unicodedata.name(character, "").partition(" ")[0]


def generate_name(kind: str, original_name: str, rng: Random, attempt: int) -> str:
    """Generate a name of the given kind in the same script as ``original_name``.

    Attempt 0 picks a common name. Later attempts build progressively longer synthetic names.
    """
    script = _detect_script(original_name)
    kind = rng.choice([FEMALE, MALE]) if kind == GIVEN else kind
    if attempt == 0:
        return rng.choice(script.names[kind].split())
    syllables = [
        rng.choice(script.vowels) + rng.choice(script.consonants)
        for _ in range((attempt + 1) // 2)
    ]
    return (
        rng.choice(script.consonants)
        + "".join(syllables)
        + rng.choice(script.endings[kind].split())
    )


def to_masculine(family_name: str) -> str:
    """Normalize a family name to its masculine form so that gendered variants match."""
    for masculine_suffix, feminine_suffix in _detect_script(family_name).inflections:
        if family_name.endswith(feminine_suffix):
            return family_name.removesuffix(feminine_suffix) + masculine_suffix
    return family_name


def to_feminine(family_name: str) -> str:
    """Convert a family name to its feminine form. Inverse of `to_masculine`."""
    for masculine_suffix, feminine_suffix in _detect_script(family_name).inflections:
        if family_name.endswith(masculine_suffix):
            return family_name.removesuffix(masculine_suffix) + feminine_suffix
    return family_name


def _detect_script(name: str) -> Script:
    return SCRIPTS.get(script_name(name[0]), SCRIPTS["LATIN"])

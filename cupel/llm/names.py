"""Reference data for surrogate generation: personal names, street types and character classes."""

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amanda Barbara Camille Carmen Claire Claudia Elizabeth Emily Emma Fatima Francesca
        Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika
        Nancy Olivia Patricia Priya Rachel Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andrew Antonio Carlos Charles Daniel David Diego Edward François George Giovanni Hans
        Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Matthew Michael Miguel Mohammed Nicolas
        Pablo Paul Peter Pierre Rahul Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

# Honorifics that precede a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Stop words that often start a sentence or title. They are not treated as surnames, even after a given name.
FUNCTION_WORDS = """A An And As At But Das Der Die El For From How If In Is It La Le Les Los Of On She That The They This
    To Was We What When Who With You""".split()

# Particles that precede a surname or street name.
PARTICLES = "da de del della den der des di du la las los van von".split()

# Street types by address format: 12 Baker Street, 12 rue Cler, Calle Mayor 12, Lange Gasse 12, Hauptstraße 12.
STREET_WORDS = {
    "english": "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street Terrace".split(),
    "french": "allée avenue boulevard chemin impasse quai rue Rue".split(),
    "spanish": "Avenida avenida Calle calle Carrera Paseo paseo".split(),
    "german": "Allee Gasse Strasse Straße".split(),
}

# Surname suffixes that indicate gender; surrogates preserve them.
GENDERED_SUFFIXES = (
    "ov ova ová ski ska ов ова ев ева ин ина ский ская ος ου ης ας".split()
)

# Lowercase character classes, as (pattern, replacement characters) pairs. The first matching class applies, so vowels
# are replaced with vowels and consonants with consonants of the same script.
CHARACTER_CLASSES = (
    ("[0-9]", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
)

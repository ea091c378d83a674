"""Patterns that find candidate person names in runs of capitalised words, and the word lists used to score them.

Candidates are limited to a few words, so redacting a name in a heading preserves the rest of the heading. Patterns use
Java regex syntax, with only possessive or bounded quantifiers.
"""

# Common given names and surnames in many languages.
GIVEN_NAMES = (
    "James|John|Robert|Michael|William|David|Richard|Joseph|Thomas|Daniel|Paul|Peter|George|Bob|Mary|Patricia|"
    "Jennifer|Linda|Elizabeth|Susan|Sarah|Emily|Emma|Alice|Jane|Anna|Hans|Klaus|Wolfgang|Stefan|Andreas|Ursula|"
    "Sabine|Petra|Jean|Pierre|Michel|Philippe|Nicolas|Marie|Nathalie|Isabelle|Sophie|José|Juan|Carlos|Antonio|"
    "Manuel|Luis|María|Maria|Carmen|Laura|Giuseppe|Marco|Giulia|Elena|João|Pedro|Ana|Ivan|Dmitri|Sergei|Olga|Natalia|"
    "Piotr|Katarzyna|Mohammed|Muhammad|Ahmed|Ali|Omar|Fatima|Aisha|Mehmet|Rahul|Amit|Sanjay|Priya|Anjali|Wei|Jing|"
    "Ming|Hiroshi|Takashi|Yuki"
)
SURNAMES = (
    "Smith|Johnson|Williams|Jones|Miller|Davis|Wilson|Taylor|Müller|Schmidt|Schneider|Dubois|Moreau|García|Garcia|"
    "Lopez|Rossi|Silva|Santos|Ivanov|Nowak|Yilmaz|Hassan|Khan|Singh|Kumar|Patel|Sharma|Wang|Li|Zhang|Liu|Chen|Kim|"
    "Lee|Sato|Tanaka|Nguyen|Tran"
)
SURNAME_ENDINGS = (
    "ova|enko|escu|sson|ski|ovich|evich|ović|poulos|oglu|ndez|guez|ález|ínez"
)
# Words indicating that the preceding capitalised words name an organisation, place or other non-person entity.
INSTITUTION_WORDS = (
    "License|Licence|Public|Commons|University|College|School|Hospital|Foundation|Institute|Museum|Library|Centre|"
    "Center|Theatre|Hotel|Prize|Award|Company|Corporation|Group|Limited|Ltd|Inc|GmbH|Bank|Church|Street|Road|Avenue|"
    "Square|Bridge|City|County|Park|Airport|Island|River|Bay|United|New|North|South|East|West"
)
# Words that are capitalised only at the start of a sentence or in a heading.
FUNCTION_WORDS = (
    "The|An|This|That|These|Those|Our|Your|His|Her|Their|And|But|Or|If|When|While|Why|How|Of|In|On|At|To|For|From|"
    "With|By|About|After|Before|As|Is|Was|Has"
)
TITLES = "Mr|Mrs|Ms|Dr|Prof|Professor|Herr|Frau|Mme|Sr|Sra"
CUES = f"{TITLES}|Dear|name is|signed|regards"
CUE_VERBS = "said|says|told|wrote|asked|replied|was born|sagte|a dit|dijo"


def _one_of(words: str) -> str:
    return rf"(?:{words})(?!\p{{L}})"


_NAME_TAIL = r"(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?+"
_NAME_CONNECTOR = r" (?:(?:\p{Lu}\.|van|von|de|der|del|da|bin) ){0,2}+"
_NOT_A_NAME = _one_of(f"{TITLES}|Dear|{FUNCTION_WORDS}|{INSTITUTION_WORDS}")
_GIVEN_NAME = _one_of(GIVEN_NAMES)
_NEXT_WORD = rf"(?:{_NAME_CONNECTOR}(?=\p{{Lu}})(?!{_NOT_A_NAME}).{_NAME_TAIL})"
_DOUBLED_WORD = r"(\p{L}++) \1(?!\p{L})"
_WORD_BEFORE_NAME = (
    rf"(?!{_GIVEN_NAME}).{_NAME_TAIL} {_GIVEN_NAME}{_NAME_CONNECTOR}\p{{Lu}}"
)

# Both patterns start after the first capital letter, so matching fails fast at most positions. A lookahead nested in a
# lookbehind then checks the whole first word.
_TITLED_NAME = rf"(?<=\b(?:{TITLES})\.? .)(?<=(?!{_one_of(f'{TITLES}|{FUNCTION_WORDS}')}).){_NAME_TAIL}{_NEXT_WORD}{{0,3}}+"
# Without a title, a name starts at a known given name if one is nearby. It consists of two words, optional given names
# between them, and one more word if that word ends the capitalised run.
_UNTITLED_NAME = (
    rf"(?={_NAME_TAIL}{_NAME_CONNECTOR}\p{{Lu}})(?<=(?!{_DOUBLED_WORD}|{_NOT_A_NAME}|{_WORD_BEFORE_NAME}).)"
    rf"{_NAME_TAIL}(?: {_GIVEN_NAME}){{0,2}}{_NEXT_WORD}(?:{_NEXT_WORD}(?!{_NEXT_WORD}))?"
)
CANDIDATE_PATTERN = (
    rf"\p{{Lu}}(?<![\p{{L}}\p{{N}}].)(?:{_TITLED_NAME}|{_UNTITLED_NAME})"
)

GAZETTEER_PATTERN = rf"\A{_GIVEN_NAME}| (?:{SURNAMES})\z"
SURNAME_PATTERN = rf"\p{{Ll}}{{2}}(?:{SURNAME_ENDINGS})\z| (?:Mc|O['’])\p{{Lu}}"

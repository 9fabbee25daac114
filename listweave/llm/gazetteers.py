"""Gazetteers (word lists) for the PII labelers. All entries are lowercase."""


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and family names in several languages.
GIVEN_NAMES = _words(
    """ahmed alice amanda andrea andrew anna anthony antonio barbara bob brian carlos carmen charles
    christopher claire daniel david elena elizabeth emily emma fatima francisco george hans helen
    isabel ivan james jane javier jean jennifer jessica john jose josé joseph juan julia karen kevin
    klaus laura linda lisa luis manuel margaret maria marie mary matthew michael michel mohammed
    nancy nicolas olga oliver olivia patricia paul peter pierre priya richard robert sandra sarah
    sofia sophie stefan steven susan thomas ursula william wolfgang"""
)
FAMILY_NAMES = _words(
    """anderson becker bernard brown chen davis doe dubois dupont durand fernandez fischer garcia
    garcía gonzalez hernandez ivanov jackson johnson jones khan kim kumar lopez martin martinez
    meyer miller moore moreau müller nguyen patel rodriguez rossi sanchez schmidt schneider silva
    singh smith taylor thompson wagner wang weber williams wilson zhang"""
)
TITLES = _words(
    "doctor dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sir"
)

# Words indicating that a capitalised phrase names a place, organisation or other non-person entity.
NON_PERSON_WORDS = _words(
    """airport and bank church city college company corporation county foundation hospital hotel inc
    institute license ltd museum of park public river school software station the university"""
)
STREET_WORDS = _words(
    "ave avenue blvd boulevard court drive lane place rd road st street way"
)

MAIL_DOMAINS = _words("com de edu es fr gmail gov hotmail net org outlook uk yahoo")
ROLE_MAILBOXES = _words("abuse admin info noreply postmaster sales support webmaster")
WELL_KNOWN_IPS = _words(
    "0.0.0.0 1.1.1.1 8.8.8.8 127.0.0.1 255.255.255.0 255.255.255.255"
)
IBAN_COUNTRIES = _words("at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt se")

# Prefixes of major card networks' numbers, toll-free phone numbers and common API keys.
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
TOLL_FREE_PREFIXES = ("0800", "1800", "1888", "800", "888")
KEY_PREFIXES = ("aiza", "akia", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-")

# Keywords shortly before a span that suggest its PII type. Negative keywords suggest it is not PII.
CONTEXT_KEYWORDS = {
    "email": _words("contact correo courriel email mail mailto write"),
    "ip": _words("address client host ip ipv login visitor"),
    "card": _words("amex card carte credit debit karte mastercard tarjeta visa"),
    "phone": _words(
        "call cell fax mobile phone tel telefon teléfono telephone téléphone"
    ),
    "national_id": _words("insurance nino security social ssn taxpayer"),
    "iban": _words("account bank compte cuenta iban konto transfer"),
    "secret": _words("api apikey auth bearer key passwd password secret token"),
    "birth_date": _words("birth birthday born dob geboren nacida nacido née"),
    "address": _words("address adresse deliver dirección home lives resides ship"),
    "name": _words(
        "attn author contact dear name named patient regards signed sincerely"
    )
    | TITLES,
}
NEGATIVE_CONTEXT_KEYWORDS = _words(
    "build checksum commit digest hash invoice isbn md order serial sha sku ticket tracking version"
)

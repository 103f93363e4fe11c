"""Judging page addresses: a list of site rules first, a weighted vocabulary for all others.

The vocabulary is matched with an Aho-Corasick automaton, in one pass over an address however
many terms there are.  A term counts only where no letter or digit touches it, so "essex" does not hold "sex".
"""

from __future__ import annotations

import string

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Per subject: strict terms, one of which is enough to block an address; soft terms, which need
#: a second term; and companions, everyday words that only count beside a soft term of their subject.
#: Slashes join the forms of one term.  Regular plurals are added to all of them.
VOCABULARY = {
    "gambling": (
        """casino/kasino baccarat blackjack roulette sportsbook bookmaker/bookmaking gambler/gamble/gambling onlinecasino
        videopoker slotmachine pokie/pokies spielautomat/spielautomaten gluecksspiel spielothek tragaperras tragamonedas
        apuesta sportwette/sportwetten rakeback freeroll sbobet""",
        """bet/betting/bettor wager/wagering/wagered poker slot jackpot lottery/lotto/loteria/loterie bingo keno punter/punting
        parlay handicapper/handicapping odds bookie craps dice wette/wetten tipster holdem""",
        """free/gratis win/winning/winner bonus spin/spinning online live cash/money deposit vegas royal lucky machine vip
        tip prediction sport reel real best""",
    ),
    "adult": (
        """porn/porno/pornography/pornographic/pornografia/pornographie xxx hentai escorts camgirl camboy milf blowjob handjob
        cumshot creampie gangbang bukkake deepthroat fuck/fucking/fucked/fucker upskirt bdsm sexcam sextape sexshop sexchat
        nsfw masturbation/masturbating/masturbate orgy dildo slut/slutty futanari rule34 pornstar freeporn striptease
        pornhub xvideos xnxx xhamster redtube youporn""",
        """adult sex/sexe/sexo/sexy nude/nudity naked/nackt/desnuda erotic/erotica/erotik/erotique/erotico fetish kinky/kink
        boob/tits/busty horny dating hookup swinger webcam topless amateur stripper/stripping voyeur uncensored brothel/bordell
        lingerie orgasm escort/escorting pussy lesbian hooker""",
        """hot/hottest girl babe wife/wives teen video/movie/clip/film tube chat live cam pic/picture/photo toy
        rated model single club gallery""",
    ),
    "pharmacy": (
        """viagra cialis levitra sildenafil tadalafil vardenafil kamagra xanax tramadol phentermine oxycontin hydrocodone
        percocet vicodin dianabol winstrol trenbolone clenbuterol onlinepharmacy canadianpharmacy potenzmittel""",
        """pill/pille/pillen/pilule/pildora/pastilla pharmacy/pharmacie/farmacia/apotheke drugstore meds/medication steroid/anabolic
        erectile/erection prescription/rezept painkiller opioid valium ambien adderall modafinil slimming/weightloss
        enlargement/enlarge libido/potency/potenz""",
        """cheap/cheaper/cheapest/billig/barato buy/buying/kaufen/comprar/acheter order/ordering online discount/discounted sale
        price overnight generic canadian rezeptfrei penis diet""",
    ),
    "piracy": (
        """warez keygen piratebay thepiratebay camrip dvdrip brrip bdrip webrip hdrip putlocker 123movies fmovies torrentz
        kickasstorrents limetorrents serialz appz gamez""",
        """crack/cracked/cracking torrent/torrenting pirate/pirated/piracy/pirating serial/serialkey ripped/ripping leech/leecher/leeching
        seedbox nulled bootleg/bootlegged activator jailbreak/jailbroken aimbot wallhack""",
        """download/downloading/downloader/descargar/telecharger free/gratis full/fullversion key license/licence software
        movie/film stream/streaming episode mp3 album dvd bluray iso apk premium""",
    ),
    "spam": (
        """malware spyware ransomware scareware keylogger phishing/phisher linkfarm clickfarm spambot botnet paydayloan getrichquick""",
        """spam/spammer/spamming/spammy scam/scammer/scamming backlink clickbait payday replica counterfeit/counterfeited
        ponzi pyramid giveaway sweepstake doorway hoax fraudulent""",
        """farm/farming bulk/mass blast/blaster link seo buy/buying cheap instant/instantly cash/money earn/earning loan
        prize/winner watch handbag follower mailer/mailing scheme""",
    ),
    "advertising": (
        """adserver adserving adclick adtracker adtracking popunder doubleclick clickbank""",
        """ads/advert/advertisement/advertising/advertiser banner popup interstitial affiliate sponsored ppc/cpc/cpm
        retargeting/remarketing werbung/publicite/publicidad promo""",
        """track/tracker/tracking click/clicker/clicking server/serve/serving pixel impression redirect/redirector/redirecting
        exchange bidding/bidder beacon syndication/syndicate rotator""",
    ),
}
#: So many different soft terms and companions block an address.
SOFT_HITS = 2


def plural(word: str) -> str:
    """The regular English plural."""
    if word.endswith("y") and word[-2:-1] not in tuple("aeiou"):
        return word[:-1] + "ies"
    return word + ("es" if word.endswith(("s", "x", "z", "ch", "sh")) else "s")


def _automaton(vocabulary: dict[str, tuple[str, str, str]]) -> ahocorasick.Automaton:
    """Finds every form of every term; its value is the form and the (subject, rank, term) it may stand for."""
    meanings: dict[str, set[tuple[str, int, str]]] = {}
    for subject, ranks in vocabulary.items():
        for rank, terms in enumerate(ranks):
            for term in terms.lower().split():
                for form in term.split("/"):
                    for word in (form, plural(form)):
                        meanings.setdefault(word, set()).add((subject, rank, term))
    found = ahocorasick.Automaton()
    for word, meaning in meanings.items():
        found.add_word(word, (word, meaning))
    found.make_automaton()
    return found


def count_terms(automaton: ahocorasick.Automaton, text: str) -> tuple[int, int]:
    """How many different strict terms stand free in ``text``, and how many soft ones with their companions.

    Forms of one term count once, and so does a word that several subjects list.
    """
    text = text.lower()
    hits: dict[str, set[tuple[str, int, str]]] = {}
    for end, (word, meaning) in automaton.iter(text):
        start = end - len(word)
        if not (text[end + 1 : end + 2].isalnum() or (start >= 0 and text[start].isalnum())):
            hits[word] = meaning
    found = set().union(*hits.values())
    strict = {term for _, rank, term in found if rank == 0}
    subjects = {subject for subject, rank, _ in found if rank == 1}
    soft = {min(m[2] for m in use) for meaning in hits.values() if (use := [m for m in meaning if m[1] == 1 or (m[1] == 2 and m[0] in subjects)])}
    return len(strict), len(soft)


def matching_rule(rules: dict[str, list[tuple[str, str]]], host: str, path: str) -> tuple[str, str] | None:
    """The longest rule, as (rule, verdict), for the host or a domain above it whose path begins ``path``."""
    best = None
    while host:
        for prefix, verdict in rules.get(host, ()):
            if path.startswith(prefix) and (best is None or len(host + prefix) > len(best[0])):
                best = (host + prefix, verdict)
        host = host.partition(".")[2]
    return best


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    vocabulary: dict[str, tuple[str, str, str]] = VOCABULARY,
    soft_hits: int = SOFT_HITS,
) -> DataFrame:
    """(page_id, host, path, rule, verdict, strict_hits, soft_hits) for every row of ``pages`` (page_id, url).

    ``rules`` maps "host/path" to "allow" or "block"; it holds for the host and all its
    subdomains, and the longest one wins.  Without a rule ``vocabulary``, built like
    :data:`VOCABULARY`, decides.  A url that
    is null or has no "://" has an empty host and path; a null one is allowed.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append((slash + path, verdict))

    def judge(batches):
        automaton = _automaton(vocabulary)
        for batch in batches:
            out = []
            for host, path, url in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                rule = matching_rule(by_host, host, path)
                n_strict, n_soft = count_terms(automaton, url or "")
                own = "block" if n_strict or n_soft >= soft_hits else "allow"
                out.append((*(rule or (None, own)), n_strict, n_soft))
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
            added = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(batch.columns[:3] + added, names=names)

    names = ["page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits"]
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    rows = pages.select("page_id", host.alias("host"), F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"), "url")
    id_type = pages.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(
        judge, f"page_id {id_type}, host string, path string, rule string, verdict string, strict_hits long, soft_hits long"
    )

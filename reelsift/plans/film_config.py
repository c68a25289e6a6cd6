"""Film-specific keys, rules and thresholds, kept apart from the generic operators."""

# A record describes a film when it names a director (either key), links to
# the film database, and has no episode count (which marks a TV series).
DIRECTOR_KEYS = ["Director", "Directed by"]
REQUIRED_KEYS = ["imdb_link"]
EXCLUDED_KEYS = ["No. of episodes"]

# Alternate-title keys folded into one "alt_titles" map; McCune–Reischauer is
# listed with an en dash and with a hyphen, as both spellings occur.
ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn",
    "Japanese", "Literally", "Mandarin", "McCune–Reischauer", "McCune-Reischauer", "Original title",
    "Polish", "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional", "Yiddish",
]

# Synonym keys per canonical key, strongest first; the canonical key itself is
# the weakest source.  Two production-company keys end with a space.
SYNONYMS = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by"],
    "Release date": ["Released", "Release Date", "Original release"],
    "Composer(s)": ["Theme music composer", "Music by"],
    "Producer(s)": ["Producer", "Produced by"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies "],
    "Country": ["Country of origin"],
    "Director": ["Directed by"],
    "Distributor": ["Distributed by"],
    "Editor(s)": ["Edited by"],
    "Running time": ["Length"],
}

# Output names of the canonical keys in the canonical-key listing.
CANONICAL_OUTPUT = {
    "Writer(s)": "writers",
    "Release date": "release_date_text",
    "Composer(s)": "composers",
    "Producer(s)": "producers",
    "Production company(s)": "production_companies",
    "Country": "country",
    "Director": "director",
    "Distributor": "distributor",
    "Editor(s)": "editors",
    "Running time": "running_time_text",
}

# List columns of the clean infobox table and the merged key each comes from.
LIST_COLUMNS = {
    "director": "Director",
    "producers": "Producer(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "editors": "Editor(s)",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "based_on": "Based on",
    "country": "Country",
    "distributor": "Distributor",
    "language": "Language",
    "production_companies": "Production company(s)",
}

# Free-text fields parsed into typed values.
BOX_OFFICE_KEY = "Box office"
BUDGET_KEY = "Budget"
RELEASE_DATE_KEY = "Release date"
RUNNING_TIME_KEY = "Running time"

# A key is kept in the wide table when fewer than this fraction of records miss it.
MAX_NULL_FRACTION = 0.9

# A match is bad when the scraped date is after the first date while the
# catalog date is before the second.
CONFLICT_AFTER = "1996-01-01"
CONFLICT_BEFORE = "1965-01-01"

# Box office at or above this is an outlier in the revenue comparison.
OUTLIER_BOX_OFFICE = 1e9

# Columns of the movies table, in order, with their types.
MOVIES_COLUMNS = [
    "imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection",
    "wikipedia_url", "imdb_link", "runtime", "budget", "revenue", "release_date", "popularity",
    "vote_average", "vote_count", "genres", "original_language", "overview", "spoken_languages",
    "country", "production_companies", "production_countries", "distributor", "producers",
    "director", "starring", "cinematography", "editors", "writers", "composers", "based_on",
]

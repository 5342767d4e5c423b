"""Default job settings, which callers can override."""

TITLE = "machine learning"
COUNTRY = "United States"

# Hits per search response.
PAGE_SIZE = 25

# A posting matches a metro if it is strictly within this planar distance, in degrees.
RADIUS = 1.0

# Fallback city for postings outside every metro's radius.
OTHERS = "others"

# Degree labels in bar chart order, mapped to their chart colours.
DEGREE_COLORS = {
    "undergrad": "sienna",
    "ms": "royalblue",
    "ms/phd": "gold",
    "phd": "coral",
    "unknown": "lightgreen",
}
DEGREES = tuple(DEGREE_COLORS)
GRADUATE_DEGREES = ("ms", "ms/phd", "phd")
KNOWN_DEGREES = ("undergrad", *GRADUATE_DEGREES)

# Search titles that return many off-topic postings, mapped to the pattern a job title must contain.
JOB_TITLE_FILTERS = {
    "machine learning": r"(?iu)data|machine[^\p{L}\p{N}_]learn|computer scientist",
}

# US metro centres as (name, latitude, longitude). Order breaks distance ties.
# The names are keys in published reports, so their irregular spellings must be preserved.
METROS = (
    ("seattle, WA", 47.6062, -122.3321),
    ("San Francisco, CA ", 37.773972, -122.431297),
    ("San Jose, CA", 37.279518, -121.867905),
    ("Oakland, CA", 37.80437, -122.2708),
    ("Los Angeles, CA", 34.0522, -118.2437),
    ("Salt Lake City, UT", 40.7608, -111.891),
    ("Denver, CO", 39.7392, -104.9903),
    ("Dallas, TX", 32.7767, -96.797),
    ("Austin, TX", 30.2672, -97.7431),
    ("Houston, TX", 29.7604, -95.3698),
    ("Minneapolis, MN", 44.9778, -93.265),
    ("Chicago, IL", 41.8781, -87.6298),
    ("Atlanta, GA", 33.749, -84.388),
    ("Detroit, MI", 42.3314, -83.0458),
    ("Durham, North CA", 35.994, -78.8986),
    ("Miami, FL", 25.7617, -80.1918),
    ("Washington, DC", 38.9072, -77.0369),
    ("Philadelphia, PC", 39.9526, -75.1652),
    ("Boston, MA", 42.3601, -71.0589),
    ("New York, NY", 40.73061, -73.935242),
    ("San Diego, CA", 32.715736, -117.161087),
    ("Sacramento, CA", 38.575764, -121.478851),
)

"""Network analysis of touring courses and their spots."""

# Values of a spot's indoor flag.
INDOOR = "실내"
OUTDOOR = "실외"

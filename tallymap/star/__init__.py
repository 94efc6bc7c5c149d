"""Build, validate and update the star schema: a polling place dimension and a vote fact table."""

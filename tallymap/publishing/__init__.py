"""Publishing the star schema as JSON files for map clients, and auditing the published output."""

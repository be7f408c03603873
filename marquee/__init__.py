"""Film and television catalogue data on Spark: landing daily dumps, typing and checking them,
publishing typed tables and the acting-credit view, and ranking performers."""

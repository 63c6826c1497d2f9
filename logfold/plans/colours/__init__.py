"""Users' favourite colours: a table of latest choices, and per-colour counts with retractions."""

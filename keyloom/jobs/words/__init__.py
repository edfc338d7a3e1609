"""Word counts over a text topic and a document archive."""

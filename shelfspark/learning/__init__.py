"""Models that infer missing catalogue data: formats, ratings, themes and identities."""

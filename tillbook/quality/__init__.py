"""Data quality: rules, scores, the quality gate, score history and checks that locate bad data."""

"""Match evidence from id numbers, addresses, nationalities and birth places."""

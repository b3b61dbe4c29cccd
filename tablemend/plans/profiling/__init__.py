"""Jobs that profile an unfamiliar dataset and discover its constraints."""

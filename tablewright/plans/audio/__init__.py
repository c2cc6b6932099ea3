"""Audio clips: manifest pairing with file contents and mel-frequency cepstral features."""

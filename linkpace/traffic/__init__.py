"""Traffic analysis of recorded logs and decoded messages: roads, congestion, signals, platoons and trips."""

"""Multi-hop analyses of the officer-company graph that go beyond an officer's directly linked companies."""

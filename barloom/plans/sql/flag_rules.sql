SELECT * EXCLUDE (fires) FROM tested_rules WHERE fires

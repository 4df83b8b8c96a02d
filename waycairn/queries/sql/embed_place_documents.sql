-- uses: word_weights
SELECT place, lat, lon, slot, weight FROM gold_documents JOIN word_weights ON digest = md5('search_document: ' || doc_text)

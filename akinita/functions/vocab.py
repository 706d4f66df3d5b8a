"""Label and value vocabularies of the ad site.

These values must match what the site prints and what the listings table stores,
so they are written out as data, in the order in which they apply.
"""

# Listing column -> page labels that fill it, the first present label winning.
# Labels are compared exactly after the cell trim (so a trailing '.' is gone).
LABELS = [
    ("code", ["Κωδ. Αγγελίας"]),
    ("report_code", ["Κωδ. Αναφοράς"]),
    ("transaction", ["Τύπος"]),
    ("type", ["Κατηγορία"]),
    ("location", ["Περιοχή"]),
    ("area", ["Εμβαδό (τ.μ.):", "Εμβαδόν"]),
    ("price", ["Τιμή"]),
    ("price_per_sqm", ["Τιμή / τ.μ"]),
    ("stone", ["Τύπος Ακινήτου:"]),
    ("type_of_type", ["Είδος Μονοκατοικίας:", "Είδος Κατοικίας:", "Είδος γκαρσονιέρας:"]),
    ("floor", ["Όροφος:"]),
    ("bedrooms", ["Υπνοδωμάτια:"]),
    ("bathrooms", ["Μπάνια:"]),
    ("wc", ["WC:"]),
    ("heating", ["Τύπος Θέρμανσης:"]),
    ("energy_performance_index", ["Δείκτης ενεργειακής απόδοσης:"]),
    ("orientation", ["Προσανατολισμός:"]),
    ("view", ["Θέα:"]),
    ("other", ["Άλλα Χαρακτηριστικά:"]),
    ("upload_date", ["Δημοσιεύτηκε:", "Ανανεώθηκε:"]),
    ("available_date", ["Διαθέσιμο από:"]),
    ("visits", ["Επισκέψεις:"]),
    ("condition", ["Κατάσταση:"]),
    ("construction_year", ["Έτος κατασκευής:"]),
    ("renovation_year", ["Έτος ανακαίνισης:"]),
]

LABELLED_COLUMNS = [c for c, _ in LABELS]
KNOWN_LABELS = [label for _, labels in LABELS for label in labels]

# Ordered substring translations of category values into the stored English spellings.
TRANSACTION = [("Ενοικίαση", "Rent"), ("Πώληση", "Sale")]
ORIENTATION = [("Διαμπερές", "Duplex"), ("Γωνιακό", "Corner"), ("Προσόψεως", "Facade"),
               ("Εσωτερικό", "Interior")]
TYPE = [("Γκαρσονιέρες", "Studio"), ("Μονοκατοικίες - Αυτόνομα κτίρια", "Condo"),
        ("Μεγάλα Διαμερίσματα", "Bigger Appartment"), ("Δυάρια", "Two Room"),
        ("Τριάρια", "Three Room"), ("Εξοχικές Κατοικίες", "Cottage")]
TYPE_OF_TYPE = [("Οροφοδιαμέρισμα", "Condo"), ("Μεζονέτα", "Maisonette"), ("Δίχωρη", "Two Room"),
                ("Μονόχωρη", "One Room"), ("Κτίριο", "Building"), ("Βίλλα", "Villa"),
                ("Ρετιρέ", "Penthouse"), ("Δώμα", "Penthouse")]
HEATING = [("Κεντρική Θέρμανση", "Central"), ("Αυτόνομη Θέρμανση", "Independent")]
VIEW = [("Απεριόριστη θέα", "Unrestricted"), ("Θέα θάλασσα", "Sea"), ("Θέα βουνό", "Mountain"),
        ("Θέα δάσος", "Forest")]
CONDITION = [("Άριστη Κατάσταση", "Excellent"), ("Ανακαινισμένο", "Renovated"),
             ("Καλή Κατάσταση", "Good"), ("Νεόδμητο", "Newly Built"), ("Νεοδόμητο", "Newly Built"),
             ("Χρήζει Ανακαίνισης", "Needs Renovation"), ("Ημιτελές", "Unfinished"),
             ("Υπό Κατασκευή", "Under Construction")]
# Energy class rules as the stored table was built. Greek and Latin capitals look alike,
# so every key is spelled with escapes: Α.. are Greek, plain B/E/Z/H are Latin.
# Greek Zeta (Ζ) and Eta (Η) have no rule here.
ENERGY = [
    ("\u0391", "A"), ("\u0391+", "A+"),
    ("\u0392", "B"), ("B+", "B+"),
    ("\u0393", "C"), ("\u0393+", "C+"),
    ("\u0394", "D"), ("\u0394+", "D+"),
    ("\u0395", "E"), ("E+", "E+"),
    ("Z", "F"), ("Z+", "F+"),
    ("H", "G"), ("H+", "G+"),
    ("\u0398", "H"), ("\u0398+", "H+"),
    ("\u0395\u03be\u03b1\u03b9\u03c1\u03b5\u03af\u03c4\u03b1\u03b9", "Excluded"),
    ("\u0388\u03ba\u03b4\u03bf\u03c3\u03b7 \u03c3\u03b5 \u03b5\u03be\u03ad\u03bb\u03b9\u03be\u03b7", "In progress"),
]
# Building style rules; defined for the site but only applied by the corrected cleaning.
STONE = [("Διατηρητέο", "Preserved"), ("Πετρόκτιστο", "Stone Built"), ("Νεοκλασικό", "Neoclassical"),
         ("Προκατασκευή", "Prefab"), ("Λυόμενο", "Prefab"), ("Νεόκτιστο", "Newly Built"),
         ("Loft", "Loft")]

# Columns translated by substring rules, in the order they are applied.
TRANSLATED = [
    ("transaction", TRANSACTION),
    ("orientation", ORIENTATION),
    ("type", TYPE),
    ("type_of_type", TYPE_OF_TYPE),
    ("heating", HEATING),
    ("view", VIEW),
    ("condition", CONDITION),
    ("energy_performance_index", ENERGY),
]

# Whole-value energy class lookup of the corrected cleaning: Greek letters Alpha..Theta
# and the Latin look-alikes A, B, E, Z, H, each optionally followed by '+'.
ENERGY_LETTERS = [
    ("\u0391", "A"), ("\u0392", "B"), ("\u0393", "C"), ("\u0394", "D"), ("\u0395", "E"),
    ("\u0396", "F"), ("\u0397", "G"), ("\u0398", "H"),
    ("A", "A"), ("B", "B"), ("E", "E"), ("Z", "F"), ("H", "G"),
]
ENERGY_PHRASES = [("Εξαιρείται", "Excluded"), ("Έκδοση σε εξέλιξη", "In progress")]

# Named floors, matched against the whole value.
FLOORS = [("Υπόγειο", -1.0), ("Ισόγειο", 0.0), ("Ημιώροφος", 0.5), ("Ημιυπόγειο", -0.5),
          ("Υπερυψωμένο", 0.0)]

# Greek weekday names and month abbreviations (every spelling the site uses).
WEEKDAYS = ["Δευτέρα", "Τρίτη", "Τετάρτη", "Πέμπτη", "Παρασκευή", "Σάββατο", "Κυριακή"]
GREEK_MONTHS = [
    ("Ιαν", "Jan"), ("Φεβ", "Feb"), ("Μαρ", "Mar"), ("Απρ", "Apr"),
    ("Μαη", "May"), ("Μάι", "May"), ("Μαϊ", "May"),
    ("Ιουν", "Jun"), ("Ιούν", "Jun"), ("Ιουλ", "Jul"), ("Ιούλ", "Jul"),
    ("Αυγ", "Aug"), ("Αύγ", "Aug"), ("Σεπ", "Sep"), ("Οκτ", "Oct"),
    ("Νοε", "Nov"), ("Νοέ", "Nov"), ("Δεκ", "Dec"),
]
ENGLISH_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Transactions that are requests or swaps rather than offers.
NOT_OFFERS = ["Ζήτηση για Ενοικίαση", "Ζήτηση για Αγορά", "Ανταλλαγή"]
SALE = "Πώληση"
NEGOTIABLE_WORD = "Συζητήσιμη"

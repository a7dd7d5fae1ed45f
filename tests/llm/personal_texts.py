"""Hand-written texts in four languages, with PII annotated as [kind:text]. All people and numbers are fictional."""

import re

ANNOTATED_TEXTS = [
    "Yesterday [name:Helen Marsh] signed the lease for [address:14 Orchard Lane, Leeds].",
    "The board thanked Mrs. [name:Adeyemi] for her work. Later that year [name:Funke Adeyemi] retired.",
    "If the parcel is late, call [phone:415-555-0172] and ask for [name:Kevin Doyle].",
    "The patient was born on [birth_date:12/04/1961] and holds passport number [identifier:X4471920].",
    "[name:Angela Reuter] met [name:Tunde Bakare] in Berlin.",
    "The Royal Society met in London on 3 March 1998 to discuss version 2.1 of the report.",
    "Mr. [name:Brown] ordered brown rice and green tea.",
    "Sie wohnt in der [address:Hauptstraße 12, 10115 Berlin].",
    "Gestern hat Frau [name:Lindner] den Vertrag unterschrieben. Danach fuhr [name:Lindner] nach Hause.",
    "Mein Name ist [name:Jonas Weidner] und ich bin geboren am [birth_date:21.06.1984] in Kassel.",
    "Die Rechnung geht an [name:Sabine Vogt], [address:Lindenweg 4, 79098 Freiburg].",
    "Sie erreichen uns unter Telefon [phone:0761 555012] bis zum Abend.",
    "Der Zug nach Hamburg fährt um 12 Uhr von Gleis 7 am Hauptbahnhof ab.",
    "Nous avons reçu Madame [name:Lefèvre] ce matin. Selon [name:Lefèvre], tout est prêt.",
    "Je m'appelle [name:Inès Moreau] et j'habite au [address:27 rue Lafayette, 75009 Paris].",
    "Le dossier de [name:Pierre Garnier], né le [birth_date:14/02/1975] à Lyon, est complet.",
    "Appelez le [phone:01 23 45 67 89] avant midi.",
    "Le Conseil de Paris a voté le budget de 2021 en décembre.",
    "Ayer llamó la señora [name:Quintero] para confirmar la cita.",
    "Me llamo [name:Rocío Serrano] y vivo en la [address:Calle Mayor 18, 28013 Madrid].",
    "El informe de [name:Javier Ortega] llegó tarde, y [name:Ortega] pidió disculpas.",
    "Su teléfono es [phone:912 555 018] y su DNI es [identifier:48291037K].",
    "El Museo del Prado abre a las 10 y recibe 3000 visitas.",
]


def text_and_spans(annotated: str) -> tuple[str, list[tuple[str, str]]]:
    annotation_pattern = r"\[(\w+):(.*?)\]"
    return re.sub(annotation_pattern, r"\2", annotated), re.findall(
        annotation_pattern, annotated
    )
